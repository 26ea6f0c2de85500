"""Brute-force reference implementations of the operators, over (id, text, ...) records."""

import re
from collections import Counter, defaultdict
from itertools import combinations
from math import inf, log10
from string import ascii_lowercase, ascii_uppercase

_ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def split(text, lower=False):
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE if lower else {}),
    )


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE),
    )


def windows(sequence, size):
    return [
        tuple(sequence[start : start + size])
        for start in range(len(sequence) - size + 1)
    ]


def null_last(number):
    return inf if number is None else number


def text_statistics(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = windows(words, 3)
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def contamination(records, items, window_size):
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for window in windows(words, min(window_size, len(words))):
                item_ids_by_window[window].add(item_id)
    lengths = {len(window) for window in item_ids_by_window}
    for doc_id, text, *_ in records:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start, window in enumerate(windows(words, length)):
                if window in item_ids_by_window:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_window[window]
        yield doc_id, len(words), tuple(sorted(hit_positions)), tuple(
            sorted(matched_ids - {None})
        ), bool(hit_positions)


def remove_boilerplate_lines(records, max_ratio, min_pages):
    def split_lines(text):
        return (
            []
            if text is None
            else [(x, x.strip(" \t\x0b\x0c\r")) for x in text.split("\n")]
        )

    def get_affixes(trimmed):
        return {trimmed[:32], trimmed[-32:]}

    def is_near_duplicate(site, lines):
        shared = [
            trimmed
            for trimmed in lines
            if any(
                affix_counts[site, affix] >= min_pages for affix in get_affixes(trimmed)
            )
        ]
        return 4 * len("".join(shared)) > 3 * len("".join(lines))

    distinct_pages = {(site, text) for _, text, _, site, _ in records}
    page_lines = [
        (site, {trimmed for _, trimmed in split_lines(text)})
        for site, text in distinct_pages
    ]
    affix_counts = Counter(
        (site, affix)
        for site, lines in page_lines
        for affix in set().union(*map(get_affixes, lines))
    )
    eligible_pages = [
        (site, lines)
        for site, lines in page_lines
        if not is_near_duplicate(site, lines)
    ]
    pages_per_site = Counter(site for site, _ in eligible_pages)
    pages_per_line = Counter(
        (site, trimmed) for site, lines in eligible_pages for trimmed in lines
    )
    boilerplate = {
        (site, trimmed)
        for (site, trimmed), count in pages_per_line.items()
        if site is not None
        and trimmed
        and count >= min_pages
        and count / pages_per_site[site] > max_ratio
    }
    for doc_id, text, _, site, _ in records:
        content_lines = [
            line
            for line, trimmed in split_lines(text)
            if (site, trimmed) not in boilerplate
        ]
        yield doc_id, None if text is None else "\n".join(content_lines), len(
            split_lines(text)
        ) - len(content_lines)


def without_repeats(records, window_size):
    """Remove repeated byte spans, returning (id, removed spans, remaining bytes) per record.

    Distinct texts with the same ID must not share a window, since their order is undefined here.
    """
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in records}, key=lambda row: null_last(row[0])
    ):
        content = (text or "").encode()
        removed_mask = bytearray(len(content))
        for start in range(len(content) - window_size + 1):
            if (window := content[start : start + window_size]) in seen:
                removed_mask[start : start + window_size] = b"\1" * window_size
            seen.add(window)
        kept_bytes = b"".join(
            content[slice(*run.span())] for run in re.finditer(b"\0+", removed_mask)
        )
        results[doc_id, text] = (
            tuple(run.span() for run in re.finditer(b"\1+", removed_mask)),
            kept_bytes,
        )
    return [(row[0], *results[row[:2]]) for row in records]


def shingles(text, size):
    words = split(text, lower=True)
    return frozenset(windows(words, min(size, len(words))) if words else ())


def near_duplicate_groups(records, shingle_size, threshold_percent):
    shingle_sets = [shingles(text, shingle_size) for _, text, *_ in records]
    groups = [{i} for i in range(len(records))]
    for a, b in combinations(range(len(records)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            for i in merged:
                groups[i] = merged
    for (doc_id, *_), doc_shingles, group in zip(records, shingle_sets, groups):
        component_id = min((records[i][0] for i in group), key=null_last)
        yield doc_id, len(doc_shingles), component_id, component_id == doc_id


class KneserNey:
    """Textbook recursive modified Kneser-Ney model, backed by dictionaries of n-gram tuples."""

    START, END = "<start of text>", "<end of text>"

    def __init__(self, texts, order):
        self.order = order
        self.words = Counter(ngram[-1] for text in texts for ngram in self.grams(text))
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.kept = Counter()
        self.totals = Counter()
        self.freed = Counter()
        for _ in range(order):
            discounts = self._discounts(Counter(counts.values()))
            for ngram, count in counts.items():
                self.kept[ngram] = count - discounts[min(count, 3) - 1]
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += count - self.kept[ngram]
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def _discounts(n):
        if n[1] and n[2] and n[3] and n[4]:
            y = n[1] / (n[1] + 2 * n[2])
            discounts = (
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            )
            if min(discounts) > 0:
                return discounts
        return 0.5, 1, 1.5

    def grams(self, text):
        tokens = [*[self.START] * (self.order - 1), *split(text, lower=True), self.END]
        return windows(tokens, self.order)

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        backoff_prob = self.probability(ngram[1:])
        total = self.totals[ngram[:-1]]
        return (
            (self.kept[ngram] + self.freed[ngram[:-1]] * backoff_prob) / total
            if total
            else backoff_prob
        )

    def scores(self, text):
        counts = [self.words[ngram[-1]] for ngram in self.grams(text)]
        smoothed_total = self.words.total() + 0.1 * (len(self.words) + 1)
        return (
            len(counts),
            sum(count > 0 for count in counts),
            sum(log10((count + 0.1) / smoothed_total) for count in counts),
            sum(log10(self.probability(ngram)) for ngram in self.grams(text)),
        )
