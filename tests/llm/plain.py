"""Brute-force reference implementations of the corpus operators, based on their definitions."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BARE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(
    text: str | None, lowercase: bool = False, pattern: str = WORD_PATTERN
) -> list[str]:
    text = text or ""
    return re.findall(pattern, text.encode().lower().decode() if lowercase else text)


def sliding_windows(items: list, width: int) -> list[tuple]:
    return [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]


def shingles(text: str | None, width: int, pattern: str = WORD_PATTERN) -> frozenset:
    tokens = words(text, True, pattern)
    return frozenset(sliding_windows(tokens, min(width, len(tokens))) if tokens else [])


def find_similar_pairs(docs: list[tuple], width: int, threshold: float) -> list[tuple]:
    sets = sorted((doc_id, shingles(text, width)) for doc_id, text in docs)
    cutoff = Fraction(str(threshold))
    pairs = (
        (a, b, len(x & y), len(x) + len(y)) for (a, x), (b, y) in combinations(sets, 2)
    )
    return [
        (a, b, n, n / (total - n))
        for a, b, n, total in pairs
        if n and n >= cutoff * (total - n)
    ]


def find_component_roots(nodes: list[int], edges: list[tuple]) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b, *_ in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def group_near_duplicates(
    docs: list[tuple], width: int, threshold: float
) -> list[tuple]:
    roots = find_component_roots(
        [doc_id for doc_id, _ in docs], find_similar_pairs(docs, width, threshold)
    )
    return [
        (doc_id, len(shingles(text, width)), roots[doc_id]) for doc_id, text in docs
    ]


def deduplicate_passages(docs: list[tuple], width: int) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(docs):
        dup_indices = set()
        for start, window in enumerate(sliding_windows(words(text), width)):
            if window in seen:
                dup_indices.update(range(start, start + width))
            seen.add(window)
        deduplicated[doc_id] = [
            word for i, word in enumerate(words(text)) if i not in dup_indices
        ]
    return deduplicated


def find_pii_spans(text: str | None) -> list[tuple]:
    def digits(match: str) -> list[int]:
        return [int(c) for c in match if c.isdigit()]

    def passes_luhn(number: list[int]) -> bool:
        return (
            sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(number[::-1]))
            % 10
            == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 13 <= len(digits(m)) <= 19 and passes_luhn(digits(m)),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def compute_text_statistics(text: str | None) -> tuple:
    text, tokens = text or "", words(text)
    lines = [line for line in text.split("\n") if words(line)]
    counts = Counter(sliding_windows(tokens, 5))
    repeated = {
        i + k
        for i, w in enumerate(sliding_windows(tokens, 5))
        if counts[w] > 1
        for k in range(5)
    }
    n_symbols = sum(c in "#*$%&|<>" for c in text)
    failed = len(tokens) < 10 or 100 * len(repeated) > 20 * len(tokens)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        n_dup_lines,
        len(repeated),
        failed,
    )


def compute_contamination(
    texts: list[str | None], benchmark: list[tuple], width: int
) -> list[tuple]:
    inverted_index = defaultdict(set)
    for item_id, text in benchmark:
        for window in shingles(text, width, BARE_WORD_PATTERN):
            inverted_index[window].add(item_id)
    lengths = set(map(len, inverted_index))
    results = []
    for text in texts:
        tokens = words(text, True, BARE_WORD_PATTERN)
        hits = set()
        matched_ids = set()
        for length in lengths:
            for start, window in enumerate(sliding_windows(tokens, length)):
                if window in inverted_index:
                    hits.update(range(start, start + length))
                    matched_ids |= inverted_index[window]
        item_ids = sorted(map(str, matched_ids - {None}))
        results.append(
            (
                len(tokens),
                len(hits),
                item_ids,
                bool(hits) and 20 * len(hits) >= len(tokens),
            )
        )
    return results


class KneserNey:
    """Textbook recursive Kneser-Ney model over dictionaries, with " " as BOS and "" as EOS."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.frequency = Counter(
            ngram[-1] for text in texts for ngram in self._grams(text)
        )
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self._grams(text))
        }
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(ngram[1:] for ngram in self.counts[n + 1])
        self.discounts = {
            n: self._discounts(counts) for n, counts in self.counts.items()
        }
        self.total, self.freed = Counter(), Counter()
        for n, counts in self.counts.items():
            for ngram, count in counts.items():
                self.total[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[n][min(count, 3)]

    def chance(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.frequency) + 1)
        backoff_prob = self.chance(ngram[1:])
        context = ngram[:-1]
        count = self.counts[len(ngram)][ngram]
        if not self.total[context]:
            return backoff_prob
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (discounted_count + self.freed[context] * backoff_prob) / self.total[
            context
        ]

    def score(self, text: str | None) -> tuple:
        ngrams = self._grams(text)
        unigram_counts = [self.frequency[ngram[-1]] for ngram in ngrams]
        smoothed_total = self.frequency.total() + len(self.frequency) + 1
        unigram_score = sum(
            math.log10((count + 1) / smoothed_total) for count in unigram_counts
        )
        score = sum(math.log10(self.chance(ngram)) for ngram in ngrams)
        return len(ngrams), sum(map(bool, unigram_counts)), unigram_score, score

    def _grams(self, text: str | None) -> list[tuple]:
        return sliding_windows(
            [" "] * (self.order - 1) + words(text, True) + [""], self.order
        )

    @staticmethod
    def _discounts(counts: Counter) -> list[float]:
        n = Counter(counts.values())
        if all(n[k] for k in (1, 2, 3, 4)):
            discounts = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]


def compute_source_targets(
    sizes: dict, weights: dict, budget: int, max_epochs: int = 3
) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weights.get(source, 0) for source in sizes if source not in capped
        }
        scale = Fraction(budget - sum(capped.values()), sum(uncapped.values()) or 1)
        over_cap = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if scale * uncapped[s] > max_epochs * sizes[s]
        }
        if not over_cap:
            return {
                s: float(capped[s] if s in capped else scale * uncapped[s])
                for s in sizes
            }
        capped |= over_cap
