import random
import string
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tallygrid.llm import jaccard_join
from tallygrid.llm.jaccard_join import drop_near_duplicates, near_duplicate_components
from tallygrid.plans.sizing import BROADCAST_BYTES_KEY
from tallygrid.session import override_settings
from tests.helpers import INT64_MAX, INT64_MIN, sort_rows, rows, measure_shuffle, table
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)

LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_duplicate_groups(records, threshold_percent=75, width=5):
    shingles = defaultdict(set)
    row_counts = Counter(doc_id for doc_id, _ in records)
    for doc_id, text in records:
        words = split_words((text or "").translate(LOWER_ASCII))
        shingles[doc_id] |= {
            tuple(words[k : k + width])
            for k in range(max(len(words) - width + 1, bool(words)))
        }
    shingles.pop(None, None)
    component = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(
            shingles[a] & shingles[b]
        ) >= threshold_percent * len(shingles[a] | shingles[b]):
            new_label, old_label = sorted((component[a], component[b]))
            component = {
                doc_id: new_label if label == old_label else label
                for doc_id, label in component.items()
            }
    return sort_rows(
        (doc_id, len(shingles[doc_id]), component[doc_id], row_counts[doc_id])
        for doc_id in shingles
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(["", "new", "other words", generate_text(rng, 1)])
    return " ".join(words)


def test_clusters_chains_and_edge_cases_match_brute_force(spark):
    rng = random.Random(5)
    originals = [generate_text(rng, rng.randrange(40, 160)) for _ in range(12)]
    texts = [
        apply_random_edits(rng, rng.choice(originals), rng.randrange(5))
        for _ in range(200)
    ]
    long_doc_words = generate_text(rng, 30_000).split()
    boundary_words = generate_text(rng, 44).split()
    texts += [
        " ".join(long_doc_words[start : start + 100]) for start in range(0, 300, 12)
    ]
    texts += [
        " ".join(words)
        for words in (
            boundary_words,
            boundary_words[:34],
            boundary_words[11:],
            long_doc_words,
            long_doc_words[5000:],
        )
    ]
    texts += [*EDGE_CASE_TEXTS * 2, "One two", "one TWO", "one two one", "É", "é"]
    records = [
        *enumerate(texts),
        (None, texts[0]),
        (INT64_MIN, texts[1]),
        (INT64_MAX, texts[2]),
        (3, texts[3]),
        (4, "more"),
    ]
    assert rows(
        near_duplicate_components(
            create_documents_df(spark, records), block_bytes=20_000
        )
    ) == brute_force_duplicate_groups(records)


def test_dense_sets_requiring_second_pass_match_brute_force(spark):
    rng = random.Random(6)
    records = [
        (k, " ".join(rng.sample(string.ascii_lowercase[:20], rng.randint(4, 12))))
        for k in range(300)
    ]
    assert rows(
        near_duplicate_components(create_documents_df(spark, records), 70, 1)
    ) == brute_force_duplicate_groups(records, 70, 1)


def test_links_group_members_that_do_not_match_the_representative(spark):
    suffixes = ["a b c d", "w x y z", "w x y a"]
    records = list(
        enumerate(
            [
                *(f"rare prefix {words}" for words in suffixes),
                *["a b c d w x y z k l m n"] * 5,
            ]
        )
    )
    actual = rows(near_duplicate_components(create_documents_df(spark, records), 70, 1))
    assert actual == brute_force_duplicate_groups(records, 70, 1) and [
        row[2] for row in actual[:3]
    ] == [0, 1, 1]


def test_deduplicates_large_cluster_without_quadratic_comparisons(spark, monkeypatch):
    pair_counts = []
    original_verified = jaccard_join._PrefixFilterJoin._verified

    def spy(self, pairs, nodes):
        pair_counts.append(pairs.rows)
        return original_verified(self, pairs, nodes)

    monkeypatch.setattr(jaccard_join._PrefixFilterJoin, "_verified", spy)
    rng = random.Random(7)
    original = generate_text(rng, 150)
    cluster = [(k, apply_random_edits(rng, original, k % 3)) for k in range(1500)]
    unclustered = [
        (None, original),
        (None, original),
        (2000, None),
        (2001, None),
        (2002, "apart"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(
            create_documents_df(spark, [*cluster, cluster[0], *unclustered])
        )
    )
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert rows(deduplicated_df.select("doc_id", "text")) == sort_rows(
        [cluster[0], *unclustered]
    )
    assert sum(pair_counts) < 10 * len(cluster)


def generate_near_duplicates(rng, n_pairs):
    """Generate pairs of documents that differ only in their last words, plus null, empty and duplicate rows."""
    originals = [generate_text(rng, 200) for _ in range(n_pairs)]
    records = list(
        enumerate(
            f"{original} {suffix}"
            for original in originals
            for suffix in ("yes", "not at all")
        )
    )
    return [*records, records[0], (1, None), (None, originals[0]), (-1, None), (-2, "")]


def test_near_duplicates_are_indexed_by_one_shared_shingle(spark, monkeypatch):
    entry_counts = []
    original_likely_pairs = jaccard_join._PrefixFilterJoin._likely_pairs

    def spy(self, entries, members):
        entry_counts.append(entries.rows)
        return original_likely_pairs(self, entries, members)

    monkeypatch.setattr(jaccard_join._PrefixFilterJoin, "_likely_pairs", spy)
    records = generate_near_duplicates(random.Random(8), 30)
    assert rows(
        near_duplicate_components(create_documents_df(spark, records))
    ) == brute_force_duplicate_groups(records)
    assert 0 < sum(entry_counts) <= 2 * 30


def verify_candidate_pairs(spark, pairs, n_nodes, size):
    """Return the pairs that pass verification when nodes 0 and 1, 2 and 3, and so on have identical sets."""
    shared_expr = (
        f"transform(sequence(1, {size}), k -> xxhash64(id div 2, k)) AS shared"
    )
    nodes = spark.range(n_nodes).selectExpr(
        "id AS node", f"{size}L AS size", shared_expr
    )
    candidates = jaccard_join._Table(
        table(spark, "a bigint, b bigint", pairs), len(pairs)
    )
    return rows(jaccard_join._PrefixFilterJoin(75)._verified(candidates, nodes).df)


def test_sets_too_large_to_broadcast_are_shuffled_once_for_verification(
    spark, monkeypatch
):
    shuffle_bytes = []
    original_checkpoint = jaccard_join.checkpoint_counted

    def spy(df, columnar):
        shuffle_bytes.append(measure_shuffle(df, "dataSize"))
        return original_checkpoint(df, columnar)

    monkeypatch.setattr(jaccard_join, "checkpoint_counted", spy)
    n_nodes, size = 400, 500
    pairs = [(node, node + 1) for node in range(0, n_nodes, 2)]
    with override_settings(
        spark,
        {BROADCAST_BYTES_KEY: 100_000, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        assert verify_candidate_pairs(spark, pairs, n_nodes, size) == pairs
    assert 1 <= sum(shuffle_bytes) / (8 * size * n_nodes) < 1.1


def test_verification_handles_skewed_candidate_pairs(spark, either_join):
    pairs = [*((0, node) for node in range(1, 200)), (2, 3), (3, 4)]
    assert verify_candidate_pairs(spark, pairs, n_nodes=200, size=10) == [
        (0, 1),
        (2, 3),
    ]


@pytest.mark.parametrize("records", [[], [(1, None), (2, "alone")]])
def test_input_without_near_duplicates(spark, records):
    assert rows(
        near_duplicate_components(create_documents_df(spark, records))
    ) == brute_force_duplicate_groups(records)
