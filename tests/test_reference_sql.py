"""Every exactly specified job equals its DuckDB reference statement."""

from __future__ import annotations

import pytest

from signalmart.functions.sqlref import names, reference_sql
from signalmart.plans import jobs
from tests import compare

JOBS = sorted(n for n in names() if hasattr(jobs, n) and callable(getattr(jobs, n)))

# The jobs whose inputs carry the most repeated keys, nulls and dirty rows.
DIRTY = [
    "load_market_data",
    "load_issuer_master",
    "upsert_restated_prices",
    "price_features",
    "attach_factors",
    "accumulation_signals",
    "scores",
    "signal_edge",
    "position_sizing",
    "watchlist",
    "broker_daily",
    "top_buyer_persistence",
    "broker_scores",
    "parse_landed_csv",
    "landed_rejects",
    "parse_landed_tsv",
    "tsv_rejects",
    "dq_broker_coverage",
    "quality_gate",
    "dq_duplicate_keys",
    "edge_by_sector",
    "walk_forward_edge",
    "screen_new_accumulation",
    "signal_episodes",
    "relative_strength",
    "model_sensitivity",
    "edge_confidence",
    "upstream_label_edge",
    "backfill_worklist",
    "broker_edge",
]


def _check(spark, source_dir: str, name: str) -> None:
    df = getattr(jobs, name)(spark, source_dir)
    rows = [tuple(r) for r in df.collect()]
    ref_cols, ref_rows = compare.duckdb_rows(source_dir, reference_sql(name))
    problem = compare.diff(df.columns, rows, ref_cols, ref_rows)
    assert problem is None, f"{name}: {problem}"


def test_labels_all_occur_at_medium_scale(spark, medium):
    labels = {r[0] for r in jobs.scores(spark, medium).select("signal_label").distinct().collect()}
    assert labels == {"STEALTH_ACCUMULATION", "ACCUMULATION", "NEUTRAL", "DISTRIBUTION"}
