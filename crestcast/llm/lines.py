"""Deduplicate runs of lines across the corpus using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_except,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from crestcast.llm.frames import (
    document_key,
    let,
    text_or_empty,
    unwrap_columns,
    wrap_columns,
)


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove every line covered by a duplicate window of ``window_lines`` consecutive lines.

    Lines are split on ``\\n`` and compared exactly. Blank lines are skipped when forming windows
    and are removed only inside a removed span. Windows overlap, never cross documents, and are
    computed on the original input. The first occurrence, ordered by document and then by line, is
    not a duplicate.

    ``text`` is replaced with the remaining lines. ``removed_lines`` lists the merged removed spans
    as half-open ranges of zero-based input line numbers, and ``n_removed_lines`` counts their lines.
    Null texts and texts shorter than one window are unchanged. Copies of the same row are not
    deduplicated against each other, and empty input produces no rows. Each text remains one row,
    regardless of length.

    The aggregation returns only the first occurrence of each window; all others are duplicates.
    The window hash is never a join key, so a line that appears in every document causes no skew.
    """
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    lines = split(text_or_empty(), "\n")
    windows = docs.select(
        document_key(), _window_hashes(lines, window_lines).alias("windows")
    )
    windows = windows.select(
        "doc_key", posexplode_outer("windows").alias("window_no", "window")
    )
    first_occurrences = (
        windows.filter(col("window_no").isNotNull())
        .groupBy("window.high", "window.low")
        .agg(F.min(struct("doc_key", "window_no")).alias("first"))
        .groupBy("first.doc_key")
        .agg(collect_list("first.window_no").alias("firsts"))
    )

    df = wrap_columns(docs, document_key()).join(first_occurrences, "doc_key", "left")
    df = df.withColumn("lines", split(col("doc.text"), "\n"))
    first_seen_windows = coalesce("firsts", array())
    spans = _find_repeated_spans(
        coalesce("lines", array()), first_seen_windows, window_lines
    )
    df = df.withColumn("spans", spans)
    return unwrap_columns(
        df,
        text=array_join(_drop_spans(col("lines"), col("spans")), "\n"),
        removed_lines=col("spans"),
        n_removed_lines=aggregate(
            "spans", lit(0), lambda acc, span: acc + span.end - span.start
        ),
    )


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"\S")


def _window_indices(non_blank_lines: Column, window_lines: int) -> Column:
    last_start = size(non_blank_lines) - window_lines
    return when(last_start >= 0, sequence(lit(0), last_start)).otherwise(array())


def _window_hashes(lines: Column, window_lines: int) -> Column:
    """Return a 128-bit hash per window, since 64-bit hashes would collide in a large corpus."""

    def hash_window(window: Column) -> Column:
        return struct(
            xxhash64(window).alias("high"), xxhash64(lit(1), window).alias("low")
        )

    return let(
        F.filter(lines, _is_non_blank),
        lambda non_blank_lines: transform(
            _window_indices(non_blank_lines, window_lines),
            lambda window_no: hash_window(
                F.slice(non_blank_lines, window_no + 1, window_lines)
            ),
        ),
    )


def _find_repeated_spans(
    lines: Column, first_seen_windows: Column, window_lines: int
) -> Column:
    """Return the merged line spans covered by windows that are not in ``first_seen_windows``."""

    def merge_windows(line_nos: Column, duplicates: Column) -> Column:
        def has_gap(window_no: Column, neighbour_no: Column) -> Column:
            return coalesce(F.abs(window_no - neighbour_no) > window_lines, lit(True))

        return zip_with(
            F.filter(
                duplicates,
                lambda window_no, i: has_gap(window_no, get(duplicates, i - 1)),
            ),
            F.filter(
                duplicates,
                lambda window_no, i: has_gap(window_no, get(duplicates, i + 1)),
            ),
            lambda first, last: struct(
                get(line_nos, first).alias("start"),
                (get(line_nos, last + window_lines - 1) + 1).alias("end"),
            ),
        )

    return let(
        array_compact(
            transform(lines, lambda line, line_no: when(_is_non_blank(line), line_no))
        ),
        lambda line_nos: let(
            sort_array(
                array_except(
                    _window_indices(line_nos, window_lines), first_seen_windows
                )
            ),
            lambda duplicates: merge_windows(line_nos, duplicates),
        ),
    )


def _drop_spans(lines: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], size(lines))
    retained_slices = zip_with(
        starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
    )
    return flatten(retained_slices)
