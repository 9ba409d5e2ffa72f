from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starsift.llm import open_buckets, queries
from starsift.llm.minhash import CirculantMinHash, SimilarityConfig
from starsift.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    count_rows,
    make_edge_case_documents,
    generate_text,
    make_documents_df,
    with_extra_columns,
)

TRIGRAM_SIMILARITY = SimilarityConfig(shingle_words=3, threshold=0.85)


def brute_force_near_dedup(rows):
    """Cluster documents by comparing all pairs on three-word shingles with a Jaccard threshold of 0.85."""
    shingle_sets = []
    for _, text in rows:
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingle_sets.append(
            {
                " ".join(words[i : i + 3])
                for i in range(max(len(words) - 2, bool(words)))
            }
        )
    clusters = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        sizes = len(shingle_sets[left]), len(shingle_sets[right])
        if 100 * min(sizes) >= 85 * max(sizes) > 0 and 185 * len(
            shingle_sets[left] & shingle_sets[right]
        ) >= 85 * sum(sizes):
            for member in (merged := clusters[left] | clusters[right]):
                clusters[member] = merged
    min_doc_ids = [
        min((rows[i][0] for i in cluster if rows[i][0] is not None), default=None)
        for cluster in clusters
    ]
    return Counter(
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for (doc_id, _), shingles, min_id in zip(rows, shingle_sets, min_doc_ids)
    )


def mutate_text(text, seed, num_changes):
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), num_changes):
        words[i] = f"w{seed}x{i}"
    return " ".join(words)


def test_signatures_estimate_jaccard_similarity():
    minhash = CirculantMinHash(TRIGRAM_SIMILARITY)
    errors = []
    for seed in range(40):
        texts = [
            generate_text(seed, 300),
            mutate_text(generate_text(seed, 300), seed, seed),
        ]
        left, right = (TRIGRAM_SIMILARITY.shingles(text.encode()) for text in texts)
        signatures = [
            minhash.signature(hashes)
            for hashes in TRIGRAM_SIMILARITY.hashed_shingles(pa.array(texts))
        ]
        errors.append(
            np.mean(signatures[0] == signatures[1])
            - len(left & right) / len(left | right)
        )
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.045
    assert (
        1 - 0.85**TRIGRAM_SIMILARITY.rows_per_band
    ) ** TRIGRAM_SIMILARITY.bands <= 1e-6


def test_handles_edge_case_rows_transitive_matches_and_threshold_boundary(spark):
    words = generate_text(30, 400).split()
    rows = [
        *make_edge_case_documents(),
        *(
            (100 - step, " ".join(words[5 * step : 5 * step + 100]))
            for step in range(30)
        ),
        # 17 of 20 shared shingles is exactly the 85% threshold; 16 of 19 is just below it.
        (200, generate_text(31, 22)),
        (201, generate_text(31, 19)),
        (202, generate_text(32, 21)),
        (203, generate_text(32, 18)),
        *enumerate(
            ["Two WORDS", "two\x0b\r\nwords ", "two words", "É", "é", "two words two"],
            300,
        ),
    ]
    assert count_rows(
        mark_near_duplicates(
            with_extra_columns(make_documents_df(spark, rows)), TRIGRAM_SIMILARITY
        )
    ) == brute_force_near_dedup(rows)


def test_finds_all_matches_in_skewed_buckets(spark, eager_salting, monkeypatch):
    monkeypatch.setattr(open_buckets, "BLOCK_SHINGLES", 4000)
    # Force all texts into one LSH bucket, so comparing against a pivot finds almost no matches.
    monkeypatch.setattr(
        CirculantMinHash, "signature", lambda self, shingles: np.zeros(180, np.uint32)
    )
    rows = [
        *((n, mutate_text(generate_text(1, 120), n, 2 + n % 2)) for n in range(150)),
        *(
            (n, f"{generate_text(2, 100)} {generate_text(n, 5 + n % 30)}")
            for n in range(200, 300)
        ),
        *((n, mutate_text(generate_text(3, 200), n, 1)) for n in range(300, 400)),
    ]
    expected = brute_force_near_dedup(rows)
    assert 20 < len({row[2] for row in expected if row[0] < 150}) < 140
    assert (
        count_rows(
            mark_near_duplicates(make_documents_df(spark, rows), TRIGRAM_SIMILARITY)
        )
        == expected
    )


def test_keeps_one_row_per_cluster(spark):
    rows = [
        *make_edge_case_documents(),
        (50, generate_text(50, 300)),
        (40, mutate_text(generate_text(50, 300), 1, 3)),
        (60, generate_text(50, 300)),
    ]
    deduplicated_rows = drop_near_duplicates(
        with_extra_columns(make_documents_df(spark, rows))
    ).collect()
    duplicate_rows = [
        (4, generate_text(4, 80)),
        (None, generate_text(5, 60)),
        (50, generate_text(50, 300)),
        (60, generate_text(50, 300)),
    ]
    assert count_rows(deduplicated_rows, "doc_id", "text") == Counter(rows) - Counter(
        duplicate_rows
    )
    assert_extra_columns_preserved(deduplicated_rows)


@pytest.mark.parametrize("operator", [mark_near_duplicates, drop_near_duplicates])
def test_handles_empty_input(spark, operator):
    assert operator(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    rows = queries.read_documents(spark, sample_dir).select("doc_id", "text").collect()
    assert count_rows(
        queries.minhash_near_dedup(spark, sample_dir)
    ) == brute_force_near_dedup(rows)
