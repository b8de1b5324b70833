import random
from collections import Counter, defaultdict
from os.path import commonprefix

import pytest

from rateflow.llm import queries
from rateflow.llm.line_dedup import dedup_lines, drop_repeated_lines
from rateflow.operators.joins import MAX_BROADCAST_BYTES_CONF
from tests.llm.corpora import (
    documents,
    make_numbered_documents,
    generate_text,
    with_clashing_columns,
)


def brute_force(texts, min_lines=3, min_words=50, min_documents=5):
    """Deduplicate runs of lines without fingerprints, comparing each short run with all its earlier occurrences."""
    doc_frequency = Counter(
        line for text in texts for line in {line.strip() for line in text.split("\n")}
    )
    occurrences, results = defaultdict(list), []
    for doc_id, text in enumerate(texts):
        lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        words = [[], *[lines[i].split() for i in nonblank_indices], []]
        for start in range(len(nonblank_indices)):
            run = ()
            for last_index in nonblank_indices[start : start + min_lines]:
                run += (lines[last_index].strip(),)
                words_needed = (
                    0
                    if len(run) == min_lines
                    else min_words - len(" ".join(run).split())
                )
                is_common = len(run) == 1 and doc_frequency[run[0]] >= min_documents
                context = words[start][::-1], words[start + len(run) + 1]
                prior_contexts = (
                    other
                    for end, other in occurrences[run]
                    if end < (doc_id, nonblank_indices[start])
                )
                match_lengths = (
                    sum(len(commonprefix(pair)) for pair in zip(context, other))
                    for other in prior_contexts
                )
                if any(is_common or length >= words_needed for length in match_lengths):
                    removed_indices.update(
                        range(nonblank_indices[start], last_index + 1)
                    )
                occurrences[run].append(((doc_id, last_index), context))
                if words_needed <= 0:
                    break
        results.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed_indices)
        )
    return results


def collect_texts(df):
    return [row.text for row in sorted(df.collect())]


def test_duplicate_run_extends_in_both_directions_and_keeps_first_occurrence():
    texts = ["a\nb\nc\nd\ne\nf\ng", "x\nb\n c\r\n\nd\ne\nf\n\ny", "a\nb\nz\nd\ne"]
    rows = sorted(dedup_lines(make_numbered_documents(texts)).collect())
    assert [row.text for row in rows] == [texts[0], "x\n\ny", texts[2]]
    assert (rows[1].n_lines, rows[1].removed_lines) == (9, [1, 2, 3, 4, 5, 6])


def test_deduplicates_single_line_meeting_min_words():
    long_line = generate_text(1, 50)
    short_line = generate_text(2, 40)
    texts = [f"{long_line}\nfirst\n{short_line}", f"{short_line}\nsecond\n{long_line}"]
    assert collect_texts(dedup_lines(make_numbered_documents(texts))) == [
        texts[0],
        f"{short_line}\nsecond",
    ]


@pytest.mark.parametrize(
    ("min_lines", "min_words", "broadcast_bytes"),
    [(1, 50, 10**7), (3, 6, 0), (5, 50, 10**7)],
)
def test_dedup_of_high_frequency_lines_equals_brute_force(
    configure, min_lines, min_words, broadcast_bytes
):
    configure(MAX_BROADCAST_BYTES_CONF, broadcast_bytes)
    rng = random.Random(min_lines)
    lines = [
        "",
        " ",
        "common",
        "common",
        "common ",
        *[generate_text(seed, 1 + seed % 5) for seed in range(6)],
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 25))) for _ in range(150)]
    assert collect_texts(
        dedup_lines(make_numbered_documents(texts), min_lines, min_words)
    ) == brute_force(texts, min_lines, min_words)
    # Set min_documents above the corpus size so that only the line and word count thresholds apply.
    thresholds = min_lines, min_words, len(texts) + 1
    assert collect_texts(
        dedup_lines(make_numbered_documents(texts), *thresholds)
    ) == brute_force(texts, *thresholds)


def test_deduplicates_short_line_with_high_document_frequency():
    texts = [f"own {i}\nShare this page" + "\nYes." * (i < 2) for i in range(5)]
    assert collect_texts(dedup_lines(make_numbered_documents(texts))) == [
        texts[0],
        "own 1\nYes.",
        "own 2",
        "own 3",
        "own 4",
    ]


def test_removes_only_whole_lines_when_duplicate_passage_starts_and_ends_mid_line():
    head = generate_text(1, 4)
    middle = f"{generate_text(2, 20)}\n{generate_text(3, 23)}"
    tail = generate_text(4, 3)
    below_min_words = f"e {head.partition(' ')[2]}\n{middle}\n{tail} f"
    texts = [
        middle,
        f"a {head}\n{middle}\n{tail} b",
        f"c {head}\n{middle}\n{tail} d",
        below_min_words,
    ]
    assert collect_texts(dedup_lines(make_numbered_documents(texts))) == [
        *texts[:2],
        f"c {head}\n{tail} d",
        below_min_words,
    ]


def test_long_document_keeps_first_run_intact():
    distinct_lines = "\n".join(map(str, range(30_000)))
    texts = ["\n".join(["same"] * 30_000), f"{distinct_lines}\n{distinct_lines}"]
    assert collect_texts(dedup_lines(make_numbered_documents(texts))) == [
        "same\nsame\nsame",
        distinct_lines,
    ]


def test_edge_case_rows_preserve_schema_and_emptied_documents_are_dropped():
    first_run, second_run = "a\nb\nc", "d\ne\nf"
    rows = [
        (None, first_run),
        (1, None),
        (2, ""),
        (3, second_run),
        (3, second_run),
        (4, f"{first_run}\n"),
        (5, f"own\n{second_run}"),
    ]
    docs_df = with_clashing_columns(documents(rows))
    deduped_df = drop_repeated_lines(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [
        (None, first_run, 5),
        (1, None, None),
        (2, "", 0),
        (3, second_run, 5),
        (3, second_run, 5),
        (5, "own", 3),
    ]
    assert Counter(
        (row.doc_id, row.text, row.n_chars) for row in deduped_df.collect()
    ) == Counter(expected)
    assert dedup_lines(make_numbered_documents([])).collect() == []


def test_query_equals_brute_force(spark, medium_data):
    expected = brute_force(collect_texts(queries.read_documents(spark, medium_data)))
    assert collect_texts(queries.line_dedup(spark, medium_data)) == expected
