"""Brute-force reference for spelling variants that enumerates single-character edits."""

import re
from collections import defaultdict


def reference_word_runs(text):
    words = re.findall("[A-Za-z\u00c0-\u00ff]+", text or "")
    return [word.encode().lower().decode() for word in words]


def reference_variants(word_counts, settings):
    counts = {
        word: n
        for word, n in word_counts.items()
        if len(word) >= settings.min_length and n >= settings.min_count
    }
    letters_by_pos = defaultdict(set)
    neighbours = defaultdict(set)
    for word in counts:
        for pos, letter in enumerate(word):
            letters_by_pos[pos].add(letter)
    for word in counts:
        for pos in range(len(word)):
            for letter in ("", *letters_by_pos[pos] - {word[pos]}):
                if (candidate := word[:pos] + letter + word[pos + 1 :]) in counts:
                    neighbours[word].add(candidate)
                    neighbours[candidate].add(word)

    def find_preferred_form(word):
        most_frequent = min(
            neighbours[word],
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        return (
            most_frequent
            if counts.get(most_frequent, 0) >= settings.form_ratio * counts[word]
            else None
        )

    def find_root(word):
        return (
            find_root(find_preferred_form(word)) if find_preferred_form(word) else word
        )

    return [
        (
            word,
            find_preferred_form(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(find_preferred_form(word)),
        )
        for word, n in sorted(counts.items())
    ]
