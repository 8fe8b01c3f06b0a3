"""Naive pure-Python reference implementations of the operators, used as test oracles."""

import re
import string
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import chain, combinations, groupby

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def lowercase_words(text: str | None) -> tuple[str, ...]:
    return words(ascii_lower(text))


def repeated_spans(
    sequences: Sequence[Sequence], window: int
) -> list[list[tuple[int, int]]]:
    """Return each sequence's maximal spans covered by windows repeated anywhere in the corpus."""
    window_counts = Counter(
        seq[i : i + window] for seq in sequences for i in range(len(seq))
    )
    result = []
    for seq in sequences:
        covered = [False] * len(seq)
        for i in range(len(seq) - window + 1):
            if window_counts[seq[i : i + window]] > 1:
                covered[i : i + window] = [True] * window
        runs = (
            list(run)
            for is_covered, run in groupby(range(len(seq)), covered.__getitem__)
            if is_covered
        )
        result.append([(run[0], run[-1] + 1) for run in runs])
    return result


def remove_spans(sequence: Sequence, spans: list[tuple[int, int]]) -> list:
    removed_indices = {i for start, stop in spans for i in range(start, stop)}
    return [item for i, item in enumerate(sequence) if i not in removed_indices]


def expected_span_removals(
    docs: Sequence[tuple], window: int, split: Callable, join: Callable
) -> list[tuple]:
    """Return (id, length, removed count, spans, remaining content) for each (id, text)."""
    sequences = [split(text or "") for _, text in docs]
    return [
        (
            doc_id,
            len(seq),
            sum(b - a for a, b in spans),
            spans,
            join(remove_spans(seq, spans)),
        )
        for (doc_id, _), seq, spans in zip(
            docs, sequences, repeated_spans(sequences, window)
        )
    ]


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    tokens = lowercase_words(text)
    return {
        tokens[i : i + width] for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def components(edges: Sequence[tuple[int, int]]) -> dict[int, int]:
    """Map each node in ``edges`` to the smallest node in its connected component."""
    neighbors, labels = defaultdict(set), {}
    for src, dst in edges:
        neighbors[src].add(dst)
        neighbors[dst].add(src)
    for root in sorted(neighbors):
        frontier = [root]
        while frontier:
            if (node := frontier.pop()) not in labels:
                labels[node] = root
                frontier += neighbors[node]
    return labels


def near_duplicate_groups(
    docs: Sequence[tuple], width: int, threshold: Fraction
) -> list[tuple]:
    """Return (id, shingle count, component, degree) per (id, text), using all-pairs Jaccard."""
    ids = [row[0] for row in docs]
    shingle_sets = [shingles(text, width) for _, text in docs]
    candidates = [
        (i, shingle_set)
        for i, shingle_set in enumerate(shingle_sets)
        if ids[i] is not None
    ]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(candidates, 2)
        if (overlap := len(left & right)) and overlap >= threshold * len(left | right)
    ]
    labels = components([(ids[a], ids[b]) for a, b in edges])
    degrees = Counter(chain(*edges))
    return [
        (n, len(shingle_sets[i]), labels.get(n, n), degrees[i])
        for i, n in enumerate(ids)
    ]
