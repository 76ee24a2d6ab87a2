"""Staffing analysis: join sales to a rota that uses its own spellings of store names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.config import AnomalyThresholds
from tillbook.functions import text
from tillbook.functions.amounts import Ratio, exact_sum, cast_decimals_to_double
from tillbook.functions.calendar import DAY
from tillbook.functions.lines import is_cash, is_placeholder, is_sale
from tillbook.operators.gaps import STORE_DAY_KEY
from tillbook.operators.joins import spread
from tillbook.operators.periods import join_period_aggregates
from tillbook.operators.rota import EMPTY_CELL_VALUES, employee_name
from tillbook.scratch import materialize, materialize_all

UNSCHEDULED = "Unscheduled"

# Placeholder values for a missing shift name.
_EMPTY_SHIFT_VALUES = (*EMPTY_CELL_VALUES, "-")


def resolve_store_staff(assignments: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return distinct ``store``, ``date`` and ``employee`` rows with store aliases resolved.

    An assignment applies to the store it names and to every store that has that name as an alias.
    """
    rota = assignments.select(
        text.normalise_name("store").alias("alias"),
        "date",
        employee_name().alias("employee"),
    )
    return (
        rota.dropna(subset=["date", "employee"])
        .distinct()
        .join(aliases.distinct(), "alias", "left")
        .select(F.explode(F.array("alias", "store")).alias("store"), "date", "employee")
        .filter(F.col("store").isNotNull())
        .distinct()
    )


def with_staff_list(store_days: DataFrame, staff: DataFrame) -> DataFrame:
    """Add a sorted, possibly empty array of the day's employees from ``resolve_store_staff``."""
    staff_lists = staff.groupBy(*STORE_DAY_KEY).agg(
        F.sort_array(F.collect_list("employee")).alias("staff")
    )
    return store_days.join(staff_lists, list(STORE_DAY_KEY), "left").withColumn(
        "staff", F.coalesce("staff", F.array())
    )


def aggregate_daily_revenue(lines: DataFrame) -> DataFrame:
    """Aggregate sale line count, revenue and cash per store day with lines, for staffing checks."""
    return lines.groupBy(F.col("store_name").alias("store"), "date").agg(
        F.count_if(is_sale()).alias("line_count"),
        exact_sum("revenue", where=is_sale()).alias("revenue"),
        exact_sum("revenue", where=is_sale() & is_cash()).alias("cash"),
    )


def compute_cash_share_by_employee(
    daily_revenue: DataFrame,
    staff: DataFrame,
    limits: AnomalyThresholds = AnomalyThresholds(),
) -> DataFrame:
    """Compare a store's cash share on the trading days each employee worked with its other days."""
    cash, revenue = F.sum("cash"), F.sum("revenue")
    store_window = Window.partitionBy("store")
    trading_days = daily_revenue.filter(
        F.col("revenue") > limits.min_trading_revenue
    ).withColumns(
        {
            "store_cash": cash.over(store_window),
            "store_revenue": revenue.over(store_window),
        }
    )
    other_cash_share = Ratio.of(
        F.max("store_cash") - cash, F.max("store_revenue") - revenue
    )
    return (
        trading_days.join(staff, list(STORE_DAY_KEY))
        .groupBy("store", "employee")
        .agg(
            F.count("*").alias("days_worked"),
            F.count_if(F.col("cash") == 0).alias("no_cash_days"),
            Ratio.of(cash, revenue).value.alias("cash_share"),
            other_cash_share.value.alias("other_cash_share"),
        )
    )


def find_coverage_mismatches(
    daily_revenue: DataFrame, assignments: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Find rota dates on which a known store had sales but no staff, or staff but no sales."""
    known_store_days = daily_revenue.filter(~is_placeholder())
    sales = join_period_aggregates(
        known_store_days, assignments.select("date").distinct(), DAY, "left_semi"
    )
    staff_counts = (
        resolve_store_staff(assignments, aliases)
        .groupBy(*STORE_DAY_KEY)
        .agg(F.count("*").alias("staff_count"))
        .join(known_store_days.select("store").distinct(), "store", "left_semi")
    )
    metrics = {
        name: F.zeroifnull(name) for name in ("staff_count", "line_count", "revenue")
    }
    has_sales = F.col("line_count") > 0
    has_staff = F.col("staff_count") > 0
    finding = F.when(has_sales, "unstaffed").otherwise("no_sales")
    return cast_decimals_to_double(
        sales.join(staff_counts, list(STORE_DAY_KEY), "full")
        .withColumns(metrics)
        .filter(has_sales != has_staff)
        .select(*STORE_DAY_KEY, finding.alias("finding"), *metrics)
    )


def join_on_substring(
    text_df: DataFrame, text_col: str, substring_df: DataFrame, substring_col: str
) -> DataFrame:
    """Join rows where ``text_col`` contains a non-empty ``substring_col``, once per occurrence.

    Each text is exploded into its substrings of the lengths found in ``substring_df``, which turns
    the search into an equi-join and avoids a cross join.
    """
    lengths = substring_df.agg(F.collect_set(F.length(substring_col))).scalar()
    last_start = F.length(text_col) - F.col("_length") + 1
    texts_with_lengths = (
        text_df.withColumn("_lengths", lengths)
        .withColumn("_length", F.explode("_lengths"))
        .filter(F.col("_length").between(1, F.length(text_col)))
    )
    ngrams = (
        spread(texts_with_lengths.drop("_lengths"))
        .withColumn("_start", F.explode(F.sequence(F.lit(1), last_start)))
        .select(
            *text_df.columns,
            F.substring(text_col, F.col("_start"), F.col("_length")).alias(
                substring_col
            ),
        )
    )
    return ngrams.join(substring_df, substring_col)


def _label_assignments(assignments: DataFrame) -> DataFrame:
    """Return each ``employee (shift)`` label and its leftmost column per ``rota_name`` and date."""
    shift = text.trim("shift")
    shift_suffix = F.when(
        ~shift.isin(*_EMPTY_SHIFT_VALUES), F.concat(F.lit(" ("), shift, F.lit(")"))
    )
    label = F.concat(employee_name(), F.coalesce(shift_suffix, F.lit("")))
    return (
        assignments.filter(F.col("date").isNotNull() & (text.trim("store") != ""))
        .groupBy(
            text.normalise_name("store").alias("rota_name"),
            "date",
            label.alias("label"),
        )
        .agg(F.min("column_no").alias("column_no"))
    )


def _join_rota_staff(
    store_days: DataFrame, name_map: DataFrame, rota: DataFrame, match_kind: str
) -> DataFrame:
    """Join store days to the rota via ``name_map``. Unmatched days get a null ``match_kind``."""
    joined = store_days.join(name_map, "store", "left").join(
        rota, ["rota_name", "date"], "left"
    )
    labels = F.sort_array(F.collect_set(F.struct("column_no", "label")))["label"]
    return joined.groupBy(*STORE_DAY_KEY).agg(
        F.when(F.count("column_no") > 0, match_kind).alias("match_kind"),
        F.array_join(F.array_distinct(labels), ", ").alias("staff"),
    )


def lookup_on_duty_staff(
    store_days: DataFrame, assignments: DataFrame, aliases: DataFrame
) -> DataFrame:
    """List the staff for each ``store`` and ``date``, in the sheet's column order.

    A store is matched on its aliases, or on its name if it has none. Only days without an
    ``exact`` match fall back to a ``partial`` match, where the rota name contains one of those
    names or is a substring of one.
    """
    days, rota = materialize_all(
        store_days.select(*STORE_DAY_KEY).distinct(), _label_assignments(assignments)
    )
    candidates = (
        days.select("store")
        .distinct()
        .withColumn("listed_as", F.upper("store"))
        .join(
            aliases.withColumnRenamed("store", "listed_as").distinct(),
            "listed_as",
            "left",
        )
        .select("store", F.coalesce("alias", "listed_as").alias("candidate"))
    )
    exact_name_map = candidates.withColumnRenamed("candidate", "rota_name")
    exact_results = materialize(_join_rota_staff(days, exact_name_map, rota, "exact"))

    unmatched = exact_results.filter(F.col("match_kind").isNull()).select(
        *STORE_DAY_KEY
    )
    fallback_candidates, rota_names = materialize_all(
        candidates.join(unmatched, "store", "left_semi"),
        rota.select("rota_name").distinct(),
    )
    partial_name_map = (
        join_on_substring(rota_names, "rota_name", fallback_candidates, "candidate")
        .unionByName(
            join_on_substring(fallback_candidates, "candidate", rota_names, "rota_name")
        )
        .select("store", "rota_name")
        .distinct()
    )
    return (
        exact_results.filter(F.col("match_kind").isNotNull())
        .unionByName(_join_rota_staff(unmatched, partial_name_map, rota, "partial"))
        .fillna({"match_kind": "none"})
        .replace("", UNSCHEDULED, ["staff"])
        .select("date", "store", "match_kind", "staff")
    )
