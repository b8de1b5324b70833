"""Deduplicate runs of lines across a corpus using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window is the shortest run starting at a given line that meets the removal threshold. The minimum line hash of each
window is a fingerprint, so two copies of such a run are guaranteed to share one. Only positions with a shared
fingerprint become candidates and are extended left and right. Pairwise comparison would be quadratic in the occurrences
of a common line, so each extension is hashed and compared with its first occurrence instead. Together, the overlapping
extensions cover the whole duplicate run.

A second, single-line window finds shorter duplicates. These are removed if many documents share them, or if they have
enough words when the matching ends of adjacent lines are included. Other short duplicates are treated as coincidental.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateflow.llm.texts import document_key, key_by_document, update_char_counts
from rateflow.operators.joins import lookup_join
from rateflow.storage.scratch import materialize

MIN_LINES = 3
MIN_WORDS = 50
MIN_DOCUMENTS = 5

_WHITESPACE_CHARS = " \t\v\f\r"


def dedup_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_words: int = MIN_WORDS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, original ``n_lines`` and zero-based ``removed_lines``.

    A run is removed if it has at least ``min_lines`` lines or ``min_words`` words and has an earlier, non-overlapping
    occurrence in the same text or under a smaller ``doc_id`` (nulls first). Matching words at the end of the preceding
    line and the start of the following line count towards ``min_words``, but only whole lines are removed. A line found
    in at least ``min_documents`` documents keeps only its first occurrence. Leading and trailing whitespace is ignored,
    and blank lines are removed only inside a removed run. A null text stays null and has no lines; a text with all its
    lines removed becomes empty. Rows with the same ``doc_id`` and text are treated as one document and get the same
    result. Different texts with the same ``doc_id`` are ordered by hash. Other columns are ignored, and empty input
    produces empty output.
    """
    deduped = _apply_line_removals(
        docs.select("doc_id", "text"), min_lines, min_words, min_documents
    )
    return deduped.select("row.doc_id", "text", "n_lines", "removed_lines")


def drop_repeated_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_words: int = MIN_WORDS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Return ``docs`` with texts deduplicated as in `dedup_lines`, dropping rows that this leaves blank."""
    deduped = _apply_line_removals(docs, min_lines, min_words, min_documents).filter(
        ~F.col("is_emptied")
    )
    return update_char_counts(
        deduped.select(
            F.col("row").withField("text", F.col("text")).alias("row")
        ).select("row.*")
    )


def find_repeated_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_words: int = MIN_WORDS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Return ``removed_lines`` and an ``is_emptied`` flag for each `document_key` with duplicate lines to remove."""
    if min_lines < 1:
        raise ValueError("A run must have at least one line")
    hashed = materialize(docs.select(document_key(), _hash_lines().alias("lines")))
    fingerprints = _winnow(hashed, min_lines, min_words)
    duplicate_hashes = (
        fingerprints.groupBy("hash").count().filter("count > 1").select("hash")
    )
    matches = lookup_join(fingerprints, duplicate_hashes, ["hash"], "left_semi")

    anchors = matches.groupBy("document").agg(F.collect_set("place").alias("anchors"))
    long_runs = materialize(
        _find_duplicate_runs(
            _extend(hashed.join(anchors, "document"), min_lines, min_words)
        )
    )

    occurrences = _find_repeated_line_occurrences(hashed, min_documents)
    common_lines = occurrences.filter("is_later AND is_common").select(
        *long_runs.columns
    )
    candidates = lookup_join(
        occurrences, _find_anchor_hashes(occurrences, long_runs), ["hash"], "left_semi"
    )
    short_run_anchors = candidates.groupBy("document").agg(
        F.collect_set("place").alias("anchors")
    )
    anchored = lookup_join(
        docs.select(document_key(), "text"), short_run_anchors, ["document"]
    )
    duplicates = long_runs.unionByName(common_lines).unionByName(
        _find_duplicate_runs(_build_candidate_passages(anchored, min_lines, min_words))
    )

    removals = duplicates.groupBy("document", "n_filled").agg(
        F.sort_array(_collect_distinct_elements(F.sequence("first", "last"))).alias(
            "removed_lines"
        ),
        F.size(_collect_distinct_elements(F.col("places"))).alias("n_removed"),
    )
    return removals.select(
        "document",
        "removed_lines",
        (F.col("n_removed") == F.col("n_filled")).alias("is_emptied"),
    )


def _find_duplicate_runs(runs: DataFrame) -> DataFrame:
    """Return the ``runs`` that start after the end of their first occurrence."""
    runs = materialize(runs)
    original = F.min(F.struct("document", "last")).alias("original")
    originals = (
        runs.groupBy("run")
        .agg(original, F.count("*").alias("count"))
        .filter("count > 1")
        .drop("count")
    )
    is_later = F.struct("document", F.col("first").alias("last")) > F.col("original")
    duplicates = lookup_join(runs, originals, ["run"], condition=is_later)
    return duplicates.select("document", "places", "first", "last", "n_filled")


def _find_repeated_line_occurrences(hashed: DataFrame, min_documents: int) -> DataFrame:
    """Return each occurrence of a repeated line as a single-line run with ``is_later`` and ``is_common`` flags."""
    lines = hashed.select("document", F.size("lines").alias("n_filled"), "lines")
    lines = lines.select(
        "document", "n_filled", F.posexplode("lines").alias("place", "line")
    )
    lines = lines.select("document", "n_filled", "place", "line.hash", "line.number")
    duplicate_hashes = lines.groupBy("hash").count().filter("count > 1").select("hash")
    occurrences = materialize(
        lookup_join(lines, duplicate_hashes, ["hash"], "left_semi")
    )
    first_per_document = occurrences.groupBy("hash", "document").agg(
        F.min("place").alias("place")
    )
    position = F.struct("document", "place")
    originals = first_per_document.groupBy("hash").agg(
        F.min(position).alias("original"),
        (F.count("*") >= min_documents).alias("is_common"),
    )
    run = {
        "places": F.array("place"),
        "first": F.col("number"),
        "last": F.col("number"),
    }
    return lookup_join(occurrences, originals, ["hash"]).withColumns(
        {**run, "is_later": position > F.col("original")}
    )


def _find_anchor_hashes(occurrences: DataFrame, long_runs: DataFrame) -> DataFrame:
    """Return the hashes of lines whose surrounding words must be compared.

    These are the lines where a later occurrence, or the blank lines after it, would otherwise be retained.
    """

    def find_uncovered_hashes(lines: DataFrame, places: Column) -> DataFrame:
        covered = long_runs.select("document", F.explode(places).alias("place"))
        return lines.join(covered, ["document", "place"], "left_anti").select("hash")

    duplicates = occurrences.filter("is_later")
    places = F.col("places")
    next_lines = duplicates.select("document", "place", "number").toDF(
        "next_document", "next_place", "next_number"
    )
    has_gap = F.expr(
        "next_document = document AND next_place = place + 1 AND next_number > number + 1"
    )
    gap_hashes = find_uncovered_hashes(
        duplicates.join(next_lines, has_gap, "left_semi"),
        F.slice(places, 1, F.size(places) - 1),
    )
    return (
        find_uncovered_hashes(duplicates.filter("NOT is_common"), places)
        .union(gap_hashes)
        .distinct()
    )


def _build_candidate_passages(
    anchored: DataFrame, min_lines: int, min_words: int
) -> DataFrame:
    """Extend each short run containing an anchor to ``min_words``, using every split between its two adjacent lines."""

    def get_words(place: Column) -> Column:
        return F.coalesce(F.split(F.get("lines", place)["content"], r"\s+"), F.array())

    def build_run_context(places: Column) -> Column:
        word_count = F.aggregate(
            places,
            F.lit(0),
            lambda total, place: total + F.get("lines", place)["words"],
        )
        return F.struct(
            _build_run_struct(places).alias("core"),
            (min_words - word_count).alias("missing"),
            get_words(F.array_min(places) - 1).alias("before"),
            get_words(F.array_max(places) + 1).alias("after"),
        )

    def build_run_positions(size: int) -> Column:
        starts = F.array_distinct(
            F.flatten(
                F.transform(
                    "anchors", lambda place: F.sequence(place - size + 1, place)
                )
            )
        )
        return F.transform(starts, lambda start: F.sequence(start, start + size - 1))

    hashed = anchored.select(
        "document", "anchors", _hash_lines(with_content=True).alias("lines")
    )
    runs_by_size = F.array(*map(build_run_positions, range(1, min_lines))).cast(
        "array<array<array<int>>>"
    )
    run_contexts = F.transform(F.flatten(runs_by_size), build_run_context)
    n_missing = F.col("missing")
    min_before = F.greatest(n_missing - F.size("after"), F.lit(0))
    max_before = F.least(n_missing, F.size("before"))
    # Out-of-bounds runs have a null word count, so this filter drops them too.
    short_runs = hashed.select("document", F.inline(run_contexts)).filter(
        (n_missing > 0) & (min_before <= max_before)
    )

    def add_context_hashes(n_before: Column) -> Column:
        context = F.slice("before", F.size("before") - n_before + 1, n_before), F.slice(
            "after", 1, n_missing - n_before
        )
        hashes = F.array(*[F.xxhash64(F.array_join(words, " ")) for words in context])
        return F.col("core").withField("run", F.concat("core.run", hashes))

    return short_runs.select(
        "document",
        F.inline(F.transform(F.sequence(min_before, max_before), add_context_hashes)),
    )


def _hash_lines(with_content: bool = False) -> Column:
    """Return an array of (``number``, ``hash``, ``words``) for non-blank lines. A ``place`` is an index into it."""
    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_WHITESPACE_CHARS))
    )

    def build_line_struct(line: Column, line_number: Column) -> Column:
        word_count = F.when(line != "", F.size(F.split(line, r"\s+")))
        content = [line.alias("content")] if with_content else []
        return F.struct(
            line_number.alias("number"),
            F.xxhash64(line).alias("hash"),
            word_count.alias("words"),
            *content
        )

    return F.filter(
        F.transform(trimmed, build_line_struct), lambda line: line["words"].isNotNull()
    )


def _window_positions(start: Column, min_lines: int, min_words: int) -> Column:
    """Return the positions in the window beginning at ``start``, or null if the text ends before it is complete."""
    word_count, ends = F.lit(0), []
    for offset in range(min_lines):
        word_count += F.get("lines", start + offset)["words"]
        ends.append(
            F.when(
                word_count >= (min_words if offset < min_lines - 1 else 0),
                start + offset,
            )
        )
    return F.sequence(start, F.coalesce(*ends))


def _least(places: Column) -> Column:
    """Return a window's minimum ``hash`` and its ``place``, choosing the leftmost on ties."""
    return F.array_min(
        F.transform(
            places,
            lambda place: F.struct(_hash_at(place).alias("hash"), place.alias("place")),
        )
    )


def _hash_at(place: Column) -> Column:
    return F.get("lines", place)["hash"]


def _winnow(hashed: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Return one fingerprint row for each line that has the minimum hash in some window."""
    min_positions = F.transform(
        "lines",
        lambda _, start: _least(_window_positions(start, min_lines, min_words))[
            "place"
        ],
    )
    places = F.array_distinct(F.array_compact(min_positions))
    fingerprints = F.transform(
        places,
        lambda place: F.struct(_hash_at(place).alias("hash"), place.alias("place")),
    )
    return hashed.select("document", F.inline(fingerprints))


def _extend(anchored: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Extend each anchor left by 0 to ``min_lines - 1`` lines, then right until the run forms a complete window."""
    starts = F.transform(
        "anchors",
        lambda anchor: F.sequence(F.greatest(anchor - min_lines + 1, F.lit(0)), anchor),
    )
    windows = F.transform(
        F.array_distinct(F.flatten(starts)),
        lambda start: _window_positions(start, min_lines, min_words),
    )
    return anchored.select(
        "document", F.inline(F.transform(F.array_compact(windows), _build_run_struct))
    )


def _build_run_struct(places: Column) -> Column:
    return F.struct(
        F.transform(places, _hash_at).alias("run"),
        places.alias("places"),
        F.get("lines", F.array_min(places))["number"].alias("first"),
        F.get("lines", F.array_max(places))["number"].alias("last"),
        F.size("lines").alias("n_filled"),
    )


def _collect_distinct_elements(array_col: Column) -> Column:
    """Aggregate arrays into their distinct elements. The result size is bounded by one document's line count."""
    return F.array_distinct(F.flatten(F.collect_set(array_col)))


def _apply_line_removals(
    docs: DataFrame, min_lines: int, min_words: int, min_documents: int
) -> DataFrame:
    # Use a shuffle hash join with the line numbers as the build side, so the texts are shuffled once and never sorted.
    removals = find_repeated_lines(docs, min_lines, min_words, min_documents).hint(
        "shuffle_hash"
    )
    joined = (
        key_by_document(docs)
        .join(removals, "document", "left")
        .withColumn("lines", F.split("row.text", "\n"))
    )
    n_lines = F.array_size("lines")
    retained_lines = F.array_except(F.sequence(F.lit(0), n_lines - 1), "removed_lines")
    deduped_text = F.array_join(
        F.transform(retained_lines, lambda line_number: F.get("lines", line_number)),
        "\n",
    )
    return joined.select(
        "row",
        F.when(F.col("removed_lines").isNull(), F.col("row.text"))
        .otherwise(deduped_text)
        .alias("text"),
        F.coalesce(n_lines, F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce("removed_lines", F.array()).alias("removed_lines"),
        F.coalesce("is_emptied", F.lit(False)).alias("is_emptied"),
    )
