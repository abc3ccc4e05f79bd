import random
from collections import Counter
from string import ascii_lowercase

from featurelab.llm.line_dedup import (
    LineDedupConfig,
    drop_repeated_lines,
    find_repeated_lines,
    compute_line_signatures,
)
from tests.helpers import get_physical_plan
from tests.llm.corpora import (
    brute_force_components,
    make_corpus,
    check_columns_and_collect,
    make_edge_case_rows,
    place,
    generate_text,
    split_on_whitespace,
)

_FOOTER = generate_text("footer", 25)
_DRIFTING = generate_text("drift", 150)
ROWS = [
    *make_edge_case_rows(),
    *((n, f"{generate_text(n, 12)}\n\nMenu\n{_FOOTER} page {n}") for n in range(60)),
    *((100 + n, _DRIFTING[12 * n :][:300]) for n in range(10)),
    *((200 + n, f"{_FOOTER} {generate_text(-n, 14)}") for n in range(1, 30)),
    (300, "Said twice, here.\n \nSaid twice, here.\n \nMenu.\nmenu"),
    (301, f"Menu\n\n{_FOOTER}"),
    (302, "😀" * 9 + "\n" + "😀" * 30),
]


def _shingles(line):
    return {line[i : i + 8] for i in range(max(len(line) - 7, 1))}


def _brute_force_dedup():
    docs = [
        (doc_id, text, list(enumerate((text or "").split("\n"))))
        for doc_id, text in ROWS
    ]
    lines = sorted(
        {
            (place(doc_id), *line)
            for doc_id, _, doc_lines in docs
            for line in doc_lines
            if split_on_whitespace(line[1])
        }
    )
    labels = brute_force_components([_shingles(line) for *_, line in lines], 80)
    duplicates = {
        line
        for i, (line, label) in enumerate(zip(lines, labels))
        if labels.index(label) < i
    }
    for doc_id, text, doc_lines in docs:
        removed = tuple(
            line_no
            for line_no, line in doc_lines
            if (place(doc_id), line_no, line) in duplicates
        )
        deduped_text = text and "\n".join(
            line for line_no, line in doc_lines if line_no not in removed
        )
        yield doc_id, deduped_text, len(doc_lines), len(removed), removed


def test_remaining_lines_match_brute_force(spark):
    result_df = find_repeated_lines(make_corpus(spark, ROWS), LineDedupConfig())
    actual = [(*row[:-1], tuple(row.removed)) for row in result_df.collect()]
    assert Counter(actual) == Counter(_brute_force_dedup())
    assert (300, "Said twice, here.\n \n \nMenu.\nmenu", 6, 1, (2,)) in actual
    assert (109, "", 1, 1, (0,)) in actual
    assert not any(
        keyword in get_physical_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_drops_documents_with_all_lines_removed(spark, large_lookups, many_tasks):
    docs_df = make_corpus(spark, ROWS)
    expected = [
        (doc_id, text)
        for doc_id, text, *_, removed in _brute_force_dedup()
        if split_on_whitespace(text) or not removed
    ]
    assert check_columns_and_collect(drop_repeated_lines(docs_df), docs_df) == Counter(
        expected
    )


def test_repeated_line_has_same_signature_as_single_occurrence(spark):
    occurrences_df, signatures_df = compute_line_signatures(
        make_corpus(spark, [(n, f"{_FOOTER}\n" * 5) for n in range(200)]),
        LineDedupConfig(),
    )
    _, expected_df = compute_line_signatures(
        make_corpus(spark, [(0, _FOOTER)]), LineDedupConfig()
    )
    assert occurrences_df.count() == 1000
    assert signatures_df.collect() == expected_df.collect()


def test_lsh_recall_is_high_at_threshold(spark):
    rows = []
    for pair_id in range(1500):
        shift = (5, 12, 40)[pair_id % 3]
        text = generate_text(pair_id, 120)
        rows += [
            (2 * pair_id + side, text[side * shift :][: 9 * shift + 7])
            for side in (0, 1)
        ]
    occurrences_df, signatures_df = compute_line_signatures(
        make_corpus(spark, rows), LineDedupConfig()
    )
    buckets = {
        row.place: set(row.buckets)
        for row in occurrences_df.join(signatures_df, "id").collect()
    }
    assert (
        sum(
            bool(buckets[2 * pair_id] & buckets[2 * pair_id + 1])
            for pair_id in range(1500)
        )
        >= 0.98 * 1500
    )
    assert not any(
        keyword in get_physical_plan(signatures_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_lsh_recall_at_threshold_holds_for_short_lines(spark):
    lengths, n_pairs, rng, rows = range(12, 21), 3000, random.Random(0), []
    for length in lengths:
        for pair_id in range(length * n_pairs, (length + 1) * n_pairs):
            # Synthetic lines. The second is truncated to drop as many shingles as the threshold allows.
            line = "".join(rng.choices(ascii_lowercase, k=length))
            rows += [
                (2 * pair_id, line),
                (2 * pair_id + 1, line[: length - (length - 7) // 5]),
            ]
    occurrences_df, signatures_df = compute_line_signatures(
        make_corpus(spark, rows), LineDedupConfig()
    )
    buckets = {
        row.place: set(row.buckets)
        for row in occurrences_df.join(signatures_df, "id").collect()
    }
    misses_by_length = Counter(
        len(line)
        for doc_id, line in rows[::2]
        if not buckets[doc_id] & buckets[doc_id + 1]
    )
    assert all(
        count < 0.01 * n_pairs for count in misses_by_length.values()
    ), misses_by_length


def test_lsh_false_positive_rate_is_low_for_dissimilar_lines(spark):
    n_pairs, rng, rows = 6000, random.Random(0), []
    for pair_id in range(n_pairs):
        # Synthetic lines sharing 10 of their 100 shingles. With independent hashes, 1 pair in 1,000 would collide.
        text = "".join(rng.choices(ascii_lowercase, k=107))
        rows += [(2 * pair_id, text[:62]), (2 * pair_id + 1, text[45:])]
    occurrences_df, signatures_df = compute_line_signatures(
        make_corpus(spark, rows), LineDedupConfig()
    )
    buckets = {
        row.place: set(row.buckets)
        for row in occurrences_df.join(signatures_df, "id").collect()
    }
    assert (
        sum(
            bool(buckets[2 * pair_id] & buckets[2 * pair_id + 1])
            for pair_id in range(n_pairs)
        )
        <= 0.0025 * n_pairs
    )
