"""The generic scorer: every detector of a ``ScenarioConfig`` over one table.

The input gets stable row ids and is stored. Each detector runs to the
end on a narrow projection of its own and stores a narrow table of row ids and
results, so one that fails, even in the middle of its run, is left out while the
others count. The tables are then joined by row id to those columns that are to be kept,
and the scored rows are stored in their place.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import DETECTORS, ScenarioConfig
from ledgerlens.operators.detectors import group_zscore, rule_columns
from ledgerlens.operators.ensemble import ensemble_score
from ledgerlens.operators.forest import forest_raw
from ledgerlens.operators.neighbours import ROW_ID, lof_raw, with_row_ids
from ledgerlens.operators.stats import exact_quantiles, join_small
from ledgerlens.session import stored, stored_for_now

log = logging.getLogger(__name__)


@dataclass
class Scored:
    """Scored rows (with ``_rid``) and the detectors that produced scores."""

    df: DataFrame
    present: list[str]


def model_flags(models: DataFrame, prefix: str, rate: float):
    """Flag and min-max score expressions of ``<prefix>_raw`` from the narrow table."""
    raw = f"{prefix}_raw"
    stats = models.agg(F.min(raw).alias("lo"), F.max(raw).alias("hi")).first()
    cut = exact_quantiles(models, raw, {"cut": 1.0 - rate}).first()
    flag = F.coalesce(F.col(raw) > F.lit(cut["cut"]), F.lit(False)) if cut else F.lit(False)
    lo, hi = stats["lo"], stats["hi"]
    if lo is None or hi is None or hi - lo < 1e-12:
        score = F.when(F.col(raw).isNotNull(), F.lit(0.0))
    else:
        score = (F.col(raw) - F.lit(lo)) / F.lit(hi - lo)
    return flag, score


def _zscores(base: DataFrame, config: ScenarioConfig) -> DataFrame:
    return group_zscore(base.select(ROW_ID, config.amount_col, config.group_col), config.amount_col, config.group_col,
                        config.z_threshold)


def _rules(base: DataFrame, config: ScenarioConfig) -> DataFrame:
    return rule_columns(base, config.rules)


def _forest(base: DataFrame, config: ScenarioConfig) -> DataFrame:
    raw = forest_raw(base.select(ROW_ID, config.key_col, *config.iso_features), config.key_col, config.iso_features,
                     n_trees=config.n_trees, seed=config.seed)
    return _with_flags(stored(raw.select(ROW_ID, "iso_raw")), "iso", config)


def _lof(base: DataFrame, config: ScenarioConfig) -> DataFrame:
    raw = lof_raw(base.select(ROW_ID, config.key_col, *config.lof_features), config.key_col, config.lof_features,
                  n_neighbors=config.n_neighbors, seed=config.seed)
    return _with_flags(raw, "lof", config)


def _with_flags(raw: DataFrame, prefix: str, config: ScenarioConfig) -> DataFrame:
    flag, score = model_flags(raw, prefix, config.contamination)
    return raw.withColumns({f"{prefix}_flag": flag, f"{prefix}_score": score})


RUN: dict[str, Callable[[DataFrame, ScenarioConfig], DataFrame]] = {
    "zscore": _zscores, "iso": _forest, "lof": _lof, "rule": _rules}


def _result_columns(detector: str, config: ScenarioConfig) -> dict[str, str]:
    """Names and types of what a detector adds."""
    extra = {"zscore": {"zscore": "double"}, "rule": {r.name: "boolean" for r in config.rules},
             "iso": {"iso_raw": "double"}, "lof": {"lof_raw": "double"}}[detector]
    return extra | {f"{detector}_flag": "boolean", f"{detector}_score": "double"}


def score(df: DataFrame, config: ScenarioConfig, methods: Sequence[str] = DETECTORS,
          run: Mapping[str, Callable[[DataFrame, ScenarioConfig], DataFrame]] = RUN,
          keep: Collection[str] | None = None, more: Callable[[DataFrame], DataFrame] | None = None) -> Scored:
    """Attach each detector's columns and the renormalised ensemble to every row.

    ``run`` holds what computes a detector's columns; the default fits every
    detector to the rows themselves. ``keep`` names the columns of ``df`` that the
    scored rows have (default: all); every one of them is shuffled. ``more`` derives
    further columns from the stored rows, as a table by row id.

    A detector that is not asked for or fails has NULL columns and no weight in
    the ensemble; if none is left, that is an error.
    """
    base = df if ROW_ID in df.columns else with_row_ids(df)
    out, present = base, []
    if keep is not None:
        out = base.select(ROW_ID, *[c for c in base.columns if c in keep and c != ROW_ID])
    if more is not None:
        out = out.join(more(base), ROW_ID, "left")
    with stored_for_now(df.sparkSession) as store:
        for detector in DETECTORS:
            columns = _result_columns(detector, config)
            if detector in methods:
                try:
                    found = store(run[detector](base, config).select(ROW_ID, *columns))
                except Exception:
                    log.exception("detector %s failed; it is left out of the ensemble", detector)
                else:
                    out = out.join(found, ROW_ID, "left")
                    present.append(detector)
                    continue
            out = out.withColumns({c: F.lit(None).cast(t) for c, t in columns.items()})
        if not present:
            raise RuntimeError("no detector produced scores")
        return Scored(stored(ensemble_score(out, present, config.ensemble_weights)), present)


def attach_names(top: DataFrame, dim: DataFrame, key: str, name: str) -> DataFrame:
    """Left-join one name per key from a dimension whose repeated rows are copies."""
    names = dim.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(name).alias(name))
    return join_small(top, names, key, "left")
