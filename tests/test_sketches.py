"""Bounds of the approximate summaries against exact answers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tripscope.operators import sketches, text
from tripscope.plans import catalog


def skewed_words(spark, n=60_000, vocab=5_000):
    rng = np.random.default_rng(11)
    ids = np.minimum(rng.zipf(1.3, n), vocab)
    return spark.createDataFrame([(f"w{int(i)}",) for i in ids], "word string").repartition(6)


def exact(words):
    return {r.word: r["count"] for r in text.count_tokens(words).collect()}


def test_heavy_hitters_bounds(spark):
    words = skewed_words(spark)
    truth = exact(words)
    n = sum(truth.values())
    got = {r.word: r.count_estimate for r in sketches.heavy_hitters(words, 100, capacity=200).collect()}
    assert len(got) <= 100
    for w, est in got.items():
        assert truth[w] <= est <= truth[w] + n / 201 + 1e-9
    hundredth = sorted(truth.values(), reverse=True)[99]
    assert all(w in got for w, c in truth.items() if c > hundredth + 2 * n / 201)


def test_count_min_never_undercounts(spark):
    words = skewed_words(spark)
    truth = exact(words)
    n = sum(truth.values())
    got = {r.word: r.count_estimate for r in sketches.count_min_estimates(words).collect()}
    assert set(got) == set(truth)
    over = [got[w] - truth[w] for w in truth]
    assert min(over) >= 0
    assert sum(1 for o in over if o > 1e-4 * n) <= 0.01 * len(over)


def test_approx_queries_on_book_lines(spark, sf001):
    counts = catalog.count_tokens(spark, sf001).collect()
    truth = {r.word: r["count"] for r in counts}
    n = sum(truth.values())
    est = catalog.approx_distinct_words(spark, sf001).first()[0]
    assert abs(est - len(truth)) <= 0.05 * len(truth)
    top = {r.word: r.count_estimate for r in catalog.approx_top_words(spark, sf001).collect()}
    assert all(truth[w] <= c <= truth[w] + 0.001 * n for w, c in top.items())
    cm = {r.word: r.count_estimate for r in catalog.approx_word_counts(spark, sf001).collect()}
    assert set(cm) == set(truth) and all(cm[w] >= truth[w] for w in truth)


def test_fare_quantile_ranks(spark, sf001):
    clean = catalog.cleaned_raw_trips(spark, sf001).select(F.hour("tpep_pickup_datetime").alias("hour"), "total_amount")
    values = {}
    for r in clean.collect():
        values.setdefault(r.hour, []).append(r.total_amount)
    for r in catalog.approx_fare_quantiles(spark, sf001).collect():
        v = sorted(values[r.hour])
        assert r.trips == len(v)
        for p, q in [(0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.95, r.q95)]:
            target = int(np.ceil(p * len(v)))
            lo, hi = np.searchsorted(v, q, "left") + 1, np.searchsorted(v, q, "right")
            assert lo - 0.01 * len(v) - 1 <= target <= hi + 0.01 * len(v) + 1
        assert r.q25 <= r.q50 <= r.q75 <= r.q95
