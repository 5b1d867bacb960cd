import random
import re
from collections import defaultdict

import pytest

from tallygrid.llm.decontamination import (
    drop_contaminated,
    find_contaminated_pairs,
    flag_contaminated,
)
from tests.helpers import sort_rows, rows, table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def create_benchmark_df(spark, records):
    return table(spark, "item_id bigint, text string", records)


def brute_force_contamination(records, items):
    def extract_shingles(text, width):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[k : k + width]) for k in range(len(words) - width + 1)}

    doc_shingles = defaultdict(set)
    max_containment = defaultdict(float)
    for doc_id, text in records:
        doc_shingles[doc_id].update(
            *(extract_shingles(text, width) for width in range(1, 6))
        )
    for item_id, text in items:
        item_shingles = next(
            filter(None, (extract_shingles(text, width) for width in range(5, 0, -1))),
            None,
        )
        for doc_id in doc_shingles.keys() - {None} if item_shingles else ():
            max_containment[doc_id, item_id] = max(
                max_containment[doc_id, item_id],
                len(item_shingles & doc_shingles[doc_id]) / len(item_shingles),
            )
    return sort_rows(
        (*pair, containment)
        for pair, containment in max_containment.items()
        if containment >= 0.75
    )


def test_matches_brute_force(spark, either_join):
    rng = random.Random(14)
    item_texts = [
        generate_text(rng, n_words)
        for n_words in (3, 4, 5, 6, 8, 12, 20, 21, 36, 37, 70, 300)
    ]
    items = [
        *enumerate(item_texts),
        (None, item_texts[5]),
        (5, item_texts[5]),
        (5, item_texts[6]),
        (50, None),
        (51, " ?"),
    ]

    def generate_leaked_text():
        words = rng.choice(item_texts).split()
        return (
            rng.choice([" ", ",\n"])
            .join(words[: round(len(words) * rng.uniform(0.65, 1.1))])
            .title()
        )

    texts = [
        *(
            f"{generate_text(rng, rng.randrange(40))} {generate_leaked_text()} {generate_text(rng, 3)}"
            for _ in range(200)
        ),
        *EDGE_CASE_TEXTS,
        *item_texts,
    ]
    records = [
        *enumerate(texts),
        (None, item_texts[7]),
        (0, texts[0]),
        (900, f"{generate_text(rng, 40_000)} {item_texts[4]}"),
    ]
    pairs_df = find_contaminated_pairs(
        with_conflicting_columns(create_documents_df(spark, records)),
        with_conflicting_columns(create_benchmark_df(spark, items)),
    )
    assert rows(pairs_df) == brute_force_contamination(records, items)


def test_flags_and_drops_contaminated_documents(spark):
    item = "which of the four rivers is longest"
    records = [
        (1, f"Quiz: {item}?"),
        (1, f"Quiz: {item}?"),
        (2, "four rivers"),
        (None, item),
        (3, None),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, records))
    items = create_benchmark_df(spark, [(8, item), (7, item)])
    clean_rows = [(doc_id, False, 0, None, 0.0) for doc_id in (None, 2, 3)]
    assert rows(flag_contaminated(docs, items)) == sort_rows(
        [*clean_rows, *[(1, True, 2, 7, 1.0)] * 2]
    )
    decontaminated_df = drop_contaminated(docs, items)
    assert decontaminated_df.columns == docs.columns and rows(
        decontaminated_df.select("doc_id", "text")
    ) == sort_rows(records[2:])


@pytest.mark.parametrize(("records", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_empty_input(spark, records, items):
    assert find_contaminated_pairs(
        create_documents_df(spark, records), create_benchmark_df(spark, items)
    ).isEmpty()
