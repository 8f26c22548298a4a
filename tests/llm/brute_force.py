"""Brute-force reference implementations of the operators, for inputs that fit in memory."""

import heapq
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

from tests.llm.support import sort_rows, sha256

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _mark_repeated_windows(sequences, width):
    """Yield a mask per sequence that marks the elements covered by a previously seen window."""
    seen = set()
    for sequence in sequences:
        mask = [False] * len(sequence)
        for start in range(len(sequence) - width + 1):
            window = sequence[start : start + width]
            if window in seen:
                mask[start : start + width] = [True] * width
            seen.add(window)
        yield mask


def without_repeated_strings(rows, width):
    """Return (doc_id, text, n_removed, n_spans, deduplicated bytes) for each (doc_id, text)."""
    distinct_rows = sort_rows(set(rows))
    texts = [(text or "").encode() for _, text in distinct_rows]
    results = {}
    for row, text, mask in zip(
        distinct_rows, texts, _mark_repeated_windows(texts, width)
    ):
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(text, mask) if not is_duplicate
        )
        results[row] = (
            sum(mask),
            sum(is_duplicate for is_duplicate, _ in groupby(mask)),
            deduplicated,
        )
    return [(*row, *results[row]) for row in rows]


def deduplicate_lines(rows, width):
    """Return (doc_id, non-blank lines left after deduplication) for each (doc_id, text)."""
    distinct_rows = sort_rows(set(rows))
    doc_lines = [
        tuple(filter(WORD.search, (text or "").split("\n")))
        for _, text in distinct_rows
    ]
    deduplicated = {
        row: [line for line, is_duplicate in zip(lines, mask) if not is_duplicate]
        for row, lines, mask in zip(
            distinct_rows, doc_lines, _mark_repeated_windows(doc_lines, width)
        )
    }
    return [(row[0], deduplicated[row]) for row in rows]


def similarity_classes(rows, threshold=0.8, width=5):
    """Return (doc_id, text, class_id, class_size, n_links) for each (doc_id, text).

    Classes are the connected components of documents linked by shingle Jaccard similarity.
    """
    rows, inverted_index, sizes = sort_rows(rows), defaultdict(list), []
    for index, (_, text) in enumerate(rows):
        words = WORD.findall((text or "").lower())
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        shingles = {tuple(words[start : start + width]) for start in starts}
        sizes.append(len(shingles))
        for shingle in shingles:
            inverted_index[shingle].append(index)
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if n / (sizes[a] + sizes[b] - n) >= threshold
    ]
    labels = list(range(len(rows)))
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    degrees = Counter(node for edge in edges for node in edge)
    class_sizes = Counter(labels)
    return [
        (*row, rows[label][0], class_sizes[label], degrees[index])
        for index, (row, label) in enumerate(zip(rows, labels))
    ]


def quality_counts(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def contamination(text, items, width=10):
    """Match a text against (item_id, text) items and return n_words, n_hit and the sorted ids hit."""

    def tokenize(raw_text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (raw_text or "").encode().lower()
        )

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        size = min(len(item_words), width)
        ngrams = (
            {
                tuple(item_words[start : start + size])
                for start in range(len(item_words) - size + 1)
            }
            if item_words
            else ()
        )
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def periodic_runs(words, min_repeats=4, min_words=6):
    """Return each run's (start, length, period) and the words left after collapsing the runs."""
    runs, dropped_positions = [], set()
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_equal, group in groupby(a == b for a, b in zip(words, words[period:])):
            length = len(list(group)) + period
            if is_equal and length >= max(min_words, min_repeats * period):
                run_words = words[start : start + length]
                if not any(
                    run_words[:-shift] == run_words[shift:]
                    for shift in range(1, period)
                ):
                    runs.append((start, length, period))
                    dropped_positions.update(range(start + period, start + length))
            start += length - period
    remaining_words = [
        word for index, word in enumerate(words) if index not in dropped_positions
    ]
    return sorted(runs, key=lambda run: (run[0], run[2])), remaining_words


def describe_runs(words):
    """Return the expected ``describe_periodic_runs`` columns, excluding the id."""
    runs, remaining_words = periodic_runs(words)
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    stats = (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
    lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    return (
        len(runs),
        *stats,
        sha256(lines.encode()),
        sha256(" ".join(remaining_words).encode()),
    )


def conversation_audit(rows):
    """Return the ``audit_conversations`` columns, excluding the id, for (turn, role, text) rows.

    Runs a uniform-cost search over edit sequences until the roles match the expected pattern,
    breaking ties lexicographically by edit code.
    """
    rows = [(turn, role, text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    faults = []
    for index, (_, role, text) in enumerate(rows):
        last_char = "".join(WORD.findall(text))[-1:]
        is_duplicate = (role, text) in [row[1:] for row in rows[:index]]
        fault_flags = {
            "blank": not last_char,
            "duplicate": is_duplicate,
            "truncated": last_char not in ".!?",
        }
        faults.append(next(filter(fault_flags.get, fault_flags), None))

    queue, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, index, role_codes, lines = heapq.heappop(queue)
        if index == len(rows) and re.fullmatch("(s?(ua)+)?", role_codes):
            break
        if (index, role_codes) in visited or not re.fullmatch("s?(ua)*u?", role_codes):
            continue
        visited.add((index, role_codes))
        candidates = [("I", 3, 0, role, "") for role in ("user", "assistant")]
        if index < len(rows):
            heapq.heappush(queue, (cost + 4, audit + "D", index + 1, role_codes, lines))
            if faults[index] in (None, "truncated"):
                penalty, (_, given_role, text) = (
                    3 * (faults[index] is not None),
                    rows[index],
                )
                candidates += [
                    ("R", 3 + penalty, 1, role, text) for role in ("user", "assistant")
                ]
                candidates.append(("K", penalty, 1, given_role or "?", text))
        for edit, edit_cost, step, role, text in candidates:
            next_output = role_codes + role[0], (*lines, f"{role}:{text}")
            heapq.heappush(
                queue, (cost + edit_cost, audit + edit, index + step, *next_output)
            )

    turns = {turn for turn, _, _ in rows} - {None}
    given_codes = [(role or "?")[0] for _, role, _ in rows]
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            a + b not in ("su", "ua", "au")
            for a, b in zip(given_codes, given_codes[1:])
        ),
        cost,
        audit,
        sha256("\n".join(lines).encode()),
    )


def best_fit_bins(docs, capacity):
    """Pack (doc_id, n_tokens, source, cluster) documents into bins using best-fit decreasing.

    Returns (doc_id, piece_no, bin, offset) for each piece.
    """
    pieces = [
        (
            min(n_tokens - start, capacity),
            doc_id,
            start // capacity,
            {(0, source), (1, cluster)},
        )
        for doc_id, n_tokens, source, cluster in docs
        for start in range(0, n_tokens, capacity)
    ]
    loads = [0] * len(pieces)
    bin_labels = [set() for _ in pieces]
    placements = []
    for size, doc_id, piece_no, labels in sorted(
        pieces, key=lambda piece: (-piece[0], *piece[1:3])
    ):
        candidate_bins = [
            bin_id for bin_id, load in enumerate(loads) if load + size <= capacity
        ]
        best_bin = max(
            (bin_id for bin_id in candidate_bins if not bin_labels[bin_id] & labels),
            key=loads.__getitem__,
        )
        placements.append((doc_id, piece_no, best_bin, loads[best_bin]))
        loads[best_bin] += size
        bin_labels[best_bin] |= labels
    return sorted(placements)
