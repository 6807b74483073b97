"""Tests for approximate aggregate error bounds and reproducible noise and dropout."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import desc

from shelfmark.operators.features import add_dropout, add_noise
from shelfmark.plans import evaluation, evaluation_sql, extraction
from shelfmark.sources.tables import read_table
from tests.support import collect_sorted, run_sql, read_stored_rows


def test_approx_distinct_counts_are_within_tolerance(spark, any_dir):
    groups = defaultdict(list, {(True, None): []})
    for row in read_stored_rows(any_dir, "sub_ocrs"):
        groups[True, None].append(row)
        groups[False, row["mapping_group_id"]].append(row)
    profile = collect_sorted(extraction.approx_label_profile(spark, any_dir))

    assert len(profile) == len(groups)
    for is_total, group, row_count, *estimates in profile:
        rows = groups[is_total, group]
        assert row_count == len(rows)
        columns = ("verified_ocr_value_id", "ocr_value_verified", "category_code")
        for column, estimate in zip(columns, estimates):
            exact = len({row[column] for row in rows} - {None})
            assert abs(estimate - exact) <= 0.03 * exact


def test_approx_loss_quantiles_are_within_rank_tolerance(spark, any_dir):
    losses = defaultdict(list)
    for case in run_sql(evaluation_sql.CASES, any_dir).to_pylist():
        losses[case["model_name"], case["split_name"]].append(sum(case["losses"]))
    quantiles = collect_sorted(evaluation.approx_loss_quantiles(spark, any_dir))

    assert len(quantiles) == len(losses)
    for model, split, n, *estimates in quantiles:
        sorted_losses = sorted(losses[model, split])
        assert n == len(sorted_losses)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            low = max(math.floor((quantile - 0.002) * n), 1)
            high = math.ceil((quantile + 0.002) * n)
            assert (
                sorted_losses[low - 1] - 1e-9
                <= estimate
                <= sorted_losses[high - 1] + 1e-9
            )


def check_and_pair_train_arrays(result, data_dir, columns):
    """Check that shapes, nulls and non-train splits are unchanged; return (before, after) train arrays."""
    originals = {
        row["feature_id"]: row for row in read_stored_rows(data_dir, "encoder_features")
    }
    rows, pairs = collect_sorted(result), []
    assert [row[0] for row in rows] == sorted(originals)
    for feature_id, split, *arrays in rows:
        for column, after in zip(columns, arrays):
            before = originals[feature_id][column]
            if split != "train" or before is None:
                assert after == before
            else:
                assert np.shape(after) == np.shape(before)
                pairs.append((np.array(before), np.array(after)))
    return pairs


@pytest.mark.parametrize("disturb", [add_noise, add_dropout])
def test_perturbations_depend_on_seed_but_not_partitioning(spark, odd_dir, disturb):
    features_df = read_table(spark, odd_dir, "encoder_features")
    baseline = collect_sorted(disturb(features_df))
    assert (
        collect_sorted(disturb(features_df.orderBy(desc("feature_id")).repartition(5)))
        == baseline
    )
    assert collect_sorted(disturb(features_df, seed=1)) != baseline
