"""Label jobs: split the feature table by the active watchlist and build training sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import features as feat
from ledgerlens.operators import labels as lab
from ledgerlens.operators import reports
from ledgerlens.operators import watchlist as wl
from ledgerlens.operators.skew import broadcast_if_small
from ledgerlens.plans.common import (
    BASIC_FEATURES_CTE,
    LEDGER_CTE,
    LEGS_CTE,
    UNIVERSE_CTE,
    clean_ledger,
    raw_table,
    with_ctes,
)
from ledgerlens.plans.watchlist import CONVERTED_CTE
from ledgerlens.sources.sinks import cut_lineage, new_run_dir, write_table

TRAIN_PERIOD = ("2022-01-01", "2022-02-15")
TEST_PERIOD = ("2022-02-15", "2022-04-01")


def features_and_active(spark: SparkSession, data_dir: str, run: str) -> tuple[DataFrame, DataFrame]:
    """The basic feature table (written under ``run``) and the active watchlist
    (checkpointed): the two inputs every labelling step reuses. The ledger is read once."""
    features = write_table(feat.basic_features(clean_ledger(spark, data_dir)), run + "/features")
    return features, active_among(features, raw_table(spark, data_dir, "watchlist"))


def active_among(features: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Reported addresses that have features, which are those that occur in the ledger."""
    hexes = wl.watchlist_hexes(watchlist)
    active = features.select("address").join(broadcast_if_small(hexes), "address", "left_semi")
    return cut_lineage(active)


def flagged_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic feature rows of active watchlist addresses."""
    hexes = wl.watchlist_hexes(raw_table(spark, data_dir, "watchlist"))
    return feat.basic_features_of(clean_ledger(spark, data_dir), hexes)


def unflagged_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic feature rows of all other addresses."""
    features, active = features_and_active(spark, data_dir, new_run_dir(spark, "unflagged_features"))
    return lab.unflagged_features(features, active)


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of the active watchlist, the feature table and its flagged and unflagged parts."""
    features, active = features_and_active(spark, data_dir, new_run_dir(spark, "label_counts"))
    return lab.label_counts(features, active)


def sample_negatives(
    spark: SparkSession,
    data_dir: str,
    n_flagged: int | None = None,
    ratio: int = lab.DEFAULT_RATIO,
    seed: str = lab.DEFAULT_SEED,
) -> DataFrame:
    """A reproducible seeded sample of unflagged feature rows, by default ten per flagged row."""
    features, active = features_and_active(spark, data_dir, new_run_dir(spark, "sample_negatives"))
    if n_flagged is None:
        n_flagged = lab.flagged_features(features, active).count()
    return lab.sample_negatives(lab.unflagged_features(features, active), n_flagged, ratio, seed)


def build_labelled_dataset(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    """The labelled dataset, written under ``run`` and returned as stored."""
    features = write_table(feat.basic_features(clean_ledger(spark, data_dir)), run + "/features")
    dataset = label_features(features, raw_table(spark, data_dir, "watchlist"))
    return write_table(dataset, run + "/labelled")


def label_features(features: DataFrame, watchlist: DataFrame) -> DataFrame:
    """The labelled dataset of a stored feature table."""
    active = active_among(features, watchlist)
    return lab.labelled_dataset(
        lab.flagged_features(features, active), lab.unflagged_features(features, active)
    )


def labelled_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """All flagged feature rows (label 1) plus ten seeded-sampled unflagged rows per flagged
    row (label 0), written as the labelled dataset."""
    return build_labelled_dataset(spark, data_dir, new_run_dir(spark, "labelled_dataset"))


def period_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses active in both the training and the test period."""
    return lab.period_overlap(
        clean_ledger(spark, data_dir, TRAIN_PERIOD, TEST_PERIOD), TRAIN_PERIOD, TEST_PERIOD
    )


def overlap_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic feature rows of addresses active in both periods."""
    return lab.overlap_features(clean_ledger(spark, data_dir), TRAIN_PERIOD, TEST_PERIOD)


def period_holdout_dataset(
    spark: SparkSession, data_dir: str, train: tuple = TRAIN_PERIOD, test: tuple = TEST_PERIOD
) -> DataFrame:
    """A training and a test set from separate periods, each written as a table of its own and
    returned together. Features cover the period only and labels what was reported by its end,
    so nothing of the later period leaks into the training set."""
    run = new_run_dir(spark, "period_holdout_dataset")
    reports = cut_lineage(lab.first_reports(raw_table(spark, data_dir, "watchlist")))
    sets = []
    for split, (start, end) in (("train", train), ("test", test)):
        features = feat.window_basic_features(
            clean_ledger(spark, data_dir, (start, end)), start, end
        )
        stored = write_table(lab.label_known_by(features, reports, end), f"{run}/{split}")
        sets.append(stored.select(F.lit(split).alias("split"), "*"))
    return sets[0].unionByName(sets[1])


def feature_report(
    spark: SparkSession, data_dir: str, train: tuple = TRAIN_PERIOD, test: tuple = TEST_PERIOD
) -> DataFrame:
    """How well each basic feature tells flagged from unflagged addresses, and how far it shifts
    from the training to the test period."""
    features, active = features_and_active(spark, data_dir, new_run_dir(spark, "feature_report"))
    periods = [feat.window_basic_features(clean_ledger(spark, data_dir, p), *p) for p in (train, test)]
    return reports.feature_report(features, active, *periods, feat.BASIC_FEATURES)


# ------------------------------------------------------------------ expected-result SQL

ACTIVE_CTE = (
    "active AS (SELECT address FROM hexes WHERE address IN (SELECT src FROM ledger) "
    "OR address IN (SELECT dst FROM ledger WHERE dst IS NOT NULL))"
)

LABEL_BASE = with_ctes(
    LEDGER_CTE, LEGS_CTE, UNIVERSE_CTE, BASIC_FEATURES_CTE, CONVERTED_CTE, ACTIVE_CTE,
    "flagged AS (SELECT * FROM basic WHERE address IN (SELECT address FROM active))",
    "unflagged AS (SELECT * FROM basic WHERE address NOT IN (SELECT address FROM active))",
    "sampled AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
    "(ORDER BY md5('114514' || address), address) AS rn FROM unflagged) "
    "WHERE rn <= 10 * (SELECT count(*) FROM flagged))",
    "labelled AS (SELECT *, CAST(1 AS INTEGER) AS label FROM flagged "
    "UNION ALL SELECT *, CAST(0 AS INTEGER) AS label FROM sampled)",
)

FLAGGED_FEATURES_SQL = LABEL_BASE + "SELECT * FROM flagged"
UNFLAGGED_FEATURES_SQL = LABEL_BASE + "SELECT * FROM unflagged"
SAMPLE_NEGATIVES_SQL = LABEL_BASE + "SELECT * FROM sampled"
LABELLED_DATASET_SQL = LABEL_BASE + "SELECT * FROM labelled"
LABEL_COUNTS_SQL = LABEL_BASE + (
    "SELECT (SELECT count(*) FROM active) AS active_watchlist, "
    "(SELECT count(*) FROM basic) AS feature_rows, "
    "(SELECT count(*) FROM flagged) AS flagged_rows, "
    "(SELECT count(*) FROM unflagged) AS unflagged_rows"
)

_OVERLAP_CTE = (
    "overlap AS (SELECT address FROM legs WHERE ts IS NOT NULL GROUP BY address HAVING "
    "bool_or(ts >= TIMESTAMPTZ '2022-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2022-02-15 00:00:00+00') "
    "AND bool_or(ts >= TIMESTAMPTZ '2022-02-15 00:00:00+00' AND ts < TIMESTAMPTZ '2022-04-01 00:00:00+00'))"
)

PERIOD_OVERLAP_SQL = with_ctes(LEDGER_CTE, LEGS_CTE, _OVERLAP_CTE) + "SELECT address FROM overlap"
OVERLAP_FEATURES_SQL = with_ctes(
    LEDGER_CTE, LEGS_CTE, UNIVERSE_CTE, BASIC_FEATURES_CTE, _OVERLAP_CTE
) + "SELECT * FROM basic WHERE address IN (SELECT address FROM overlap)"


def _period_set_sql(split: str, start: str, end: str) -> str:
    """One period's set: the basic features of that period's rows alone, then the label."""
    within = (
        f"ts >= TIMESTAMPTZ '{start} 00:00:00+00' AND ts < TIMESTAMPTZ '{end} 00:00:00+00'"
    )
    windowed = LEDGER_CTE.replace("ledger AS (", "whole AS (", 1)
    ctes = with_ctes(
        windowed, f"ledger AS (SELECT * FROM whole WHERE {within})",
        LEGS_CTE, UNIVERSE_CTE, BASIC_FEATURES_CTE, CONVERTED_CTE,
    )
    return ctes + (
        f"SELECT '{split}' AS split, *, CAST(address IN (SELECT hex_address FROM converted "
        f"WHERE hex_address IS NOT NULL AND reported_at < TIMESTAMPTZ '{end} 00:00:00+00') "
        "AS INTEGER) AS label FROM basic"
    )


PERIOD_HOLDOUT_DATASET_SQL = (
    f"SELECT * FROM ({_period_set_sql('train', *TRAIN_PERIOD)}) "
    f"UNION ALL SELECT * FROM ({_period_set_sql('test', *TEST_PERIOD)})"
)

# Pairs are counted by ranks, and shares of addresses from the counts of each value.
_VALUES = f"UNPIVOT (value FOR feature IN ({', '.join(feat.BASIC_FEATURES)}))"
FEATURE_REPORT_SQL = f"""WITH known AS (
  SELECT feature, round(value, 6) AS value, flagged FROM (
    SELECT * REPLACE ({', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in feat.BASIC_FEATURES)})
    FROM (SELECT *, true AS flagged FROM ({FLAGGED_FEATURES_SQL})
          UNION ALL SELECT *, false FROM ({UNFLAGGED_FEATURES_SQL}))) {_VALUES}
),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY feature ORDER BY value)
            + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS place FROM known
),
separation AS (
  SELECT feature, count(*) FILTER (flagged) AS f, count(*) FILTER (NOT flagged) AS u,
         (sum(place) FILTER (flagged) - f * (f + 1) / 2) / nullif(f * u, 0) AS auc,
         avg(CASE WHEN value = 0 THEN 1 ELSE 0 END) AS zero_share
  FROM ranked GROUP BY feature
),
periods AS (
  SELECT feature, round(value, 6) AS value, split FROM (
    SELECT * REPLACE ({', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in feat.BASIC_FEATURES)})
    FROM ({PERIOD_HOLDOUT_DATASET_SQL})) {_VALUES}
),
shares AS (
  SELECT feature,
    count(*) FILTER (split = 'train') OVER upto / nullif(count(*) FILTER (split = 'train') OVER whole, 0)
    - count(*) FILTER (split = 'test') OVER upto / nullif(count(*) FILTER (split = 'test') OVER whole, 0) AS apart
  FROM periods WINDOW upto AS (PARTITION BY feature ORDER BY value), whole AS (PARTITION BY feature)
)
SELECT feature, auc, (SELECT max(abs(apart)) FROM shares s WHERE s.feature = p.feature) AS drift, zero_share
FROM separation p"""
