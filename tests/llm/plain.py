"""Naive reference implementations that compute the expected output of the corpus operators."""

import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations

from tests.llm.made_up import Texts

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None, lower_case: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_CASE if lower_case else {})
    )


def windows(values: Sequence, width: int) -> list[tuple]:
    return [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def near_duplicates(
    texts: Texts, width: int, threshold_pct: int = 80
) -> dict[int, tuple[int, int]]:
    """Return each document's distinct shingle count and connected component id."""
    shingles = {}
    for doc_id, text in texts.items():
        words = words_of(text, lower_case=True)
        shingles[doc_id] = (
            set(windows(words, min(width, len(words)))) if words else set()
        )
    edges = [
        (left, right)
        for left, right in combinations(
            [doc_id for doc_id in shingles if shingles[doc_id]], 2
        )
        if 100 * len(shingles[left] & shingles[right])
        >= threshold_pct * len(shingles[left] | shingles[right])
    ]
    return {
        doc_id: (len(shingles[doc_id]), component)
        for doc_id, component in components(shingles, edges).items()
    }


def remove_repeated_spans(texts: Texts, width: int) -> dict[int, list[str]]:
    words_by_doc = {doc_id: words_of(text) for doc_id, text in texts.items()}
    counts = Counter(
        window for words in words_by_doc.values() for window in windows(words, width)
    )
    deduped = {}
    for doc_id, words in words_by_doc.items():
        starts = [
            start
            for start, window in enumerate(windows(words, width))
            if counts[window] > 1
        ]
        removed = {start + offset for start in starts for offset in range(width)}
        deduped[doc_id] = [word for i, word in enumerate(words) if i not in removed]
    return deduped


def deduplicate_spans(texts: Texts, width: int) -> dict[int, str | None]:
    seen, deduped = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, removed = (text or "").split("\n"), set()
        stripped_lines = [
            (i, line.strip(string.whitespace)) for i, line in enumerate(lines)
        ]
        for window in windows([line for line in stripped_lines if line[1]], width):
            line_numbers, contents = zip(*window, strict=True)
            if contents in seen:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(contents)
        deduped[doc_id] = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
    return deduped


def deduplicate_lines(
    texts: Texts, width: int, min_words: int, min_documents: int
) -> dict[int, str | None]:
    """Like ``deduplicate_spans``, but also deduplicate shorter spans that reach ``min_words`` or ``min_documents``."""
    occurrences_by_span = defaultdict(list)
    removed = defaultdict(set)
    lines_by_doc = {
        doc_id: list(enumerate((text or "").split("\n")))
        for doc_id, text in sorted(texts.items())
    }
    for doc_id, lines in lines_by_doc.items():
        non_blank_lines = [
            (i, content)
            for i, line in lines
            if (content := line.strip(string.whitespace))
        ]
        for size in range(1, width + 1):
            for window in windows(non_blank_lines, size):
                line_numbers, contents = zip(*window, strict=True)
                occurrences_by_span[contents].append(
                    (doc_id, range(line_numbers[0], line_numbers[-1] + 1))
                )
    for contents, occurrences in occurrences_by_span.items():
        span_text = "\n".join(contents)
        is_frequent = len(dict(occurrences)) >= min_documents and re.search(
            r"[^\W\d_]{2}", span_text
        )
        if (
            len(contents) == width
            or len(words_of(span_text)) >= min_words
            or is_frequent
        ):
            for doc_id, line_numbers in occurrences[1:]:
                removed[doc_id].update(line_numbers)
    return {
        doc_id: texts[doc_id]
        and "\n".join(line for i, line in lines if i not in removed[doc_id])
        for doc_id, lines in lines_by_doc.items()
    }


def leaks(
    texts: Texts, items: Texts, width: int, threshold: float
) -> dict[tuple[int, int], float]:
    """Return the best weighted Jaccard per (doc, item) over item-sized windows matching by similarity or containment."""

    def get_shingles(text: str | None) -> list[tuple]:
        return windows(re.findall(r"[^\W_]+", (text or "").upper()), width)

    item_bags = {
        item_id: Counter(get_shingles(text))
        for item_id, text in items.items()
        if get_shingles(text)
    }
    item_frequency = Counter(
        shingle for item_bag in item_bags.values() for shingle in item_bag
    )

    def sum_idf(bag: Counter) -> int:
        return sum(
            count * (len(item_bags) // max(item_frequency[shingle], 1)).bit_length()
            for shingle, count in bag.items()
        )

    def get_covered_positions(shingles: Sequence, other_shingles: Sequence) -> set[int]:
        common = set(shingles) & set(other_shingles)
        return {
            start + offset
            for start, shingle in enumerate(shingles)
            if shingle in common
            for offset in range(width)
        }

    def contains(window: Sequence, item: Sequence) -> bool:
        positions = range(len(item) + width - 1)
        if len(get_covered_positions(window, item)) / len(positions) < threshold:
            return False
        weights = [
            min(
                sum_idf(Counter([shingle]))
                for shingle in item[max(i - width + 1, 0) : i + 1]
            )
            for i in positions
        ]
        return (
            sum(weights[i] for i in get_covered_positions(item, window)) / sum(weights)
            >= threshold
        )

    best_scores = {}
    item_shingles = {item_id: get_shingles(text) for item_id, text in items.items()}
    for doc_id, text in texts.items():
        doc_shingles = get_shingles(text)
        for item_id, item_bag in item_bags.items():
            if not item_bag.keys().isdisjoint(doc_shingles):
                for window in windows(
                    doc_shingles + [None] * (item_bag.total() - len(doc_shingles)),
                    item_bag.total(),
                ):
                    window_bag = Counter(window)
                    similarity = sum_idf(window_bag & item_bag) / sum_idf(
                        window_bag | item_bag
                    )
                    if similarity >= threshold or contains(
                        window, item_shingles[item_id]
                    ):
                        best_scores[doc_id, item_id] = max(
                            similarity, best_scores.get((doc_id, item_id), 0)
                        )
    return best_scores
