"""Recommend earlier devices that a new submission is likely to cite as predicates.

Each device belongs to several peer groups (the ``circle`` column). Each group generates two ranked candidate
lists: its most recent members, and the predicates its members cite most. A hit rate for each list, group kind
and rank is learned on a period before the cutoff, and a candidate's score is the sum of its hit rates. There is
no pairwise comparison within a group, so the cost is linear in the number of submissions.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medweave.models.storage import report_metrics
from medweave.operators.ordered import with_global_position
from medweave.operators.registry import get_decision_dates, normalized_applicant
from medweave.operators.skew import skew_join, tagged_union
from medweave.sources.scratch import materialize
from medweave.sources.tables import save_table

MAX_RECOMMENDATIONS = 10
LEARNING_PERIOD = timedelta(days=5 * 365)
# Pseudo-count of misses that smooths each hit rate, so that ranks with few observations are not overweighted.
PRIOR_MISSES = 20

_PEER_GROUP_KEYS = ["kind", "circle"]
_RANK_KEYS = ["list", "kind", "rank"]
_GLOBAL_GROUP = "all"


def _top_n_per_group(df: DataFrame, keys: list[str], *order_by: Column) -> DataFrame:
    """Return each group's top ten predicates with their ``rank``. Spark applies the limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(keys).orderBy(*order_by, "predicate"))
    return df.withColumn("rank", rank).filter(F.col("rank") <= MAX_RECOMMENDATIONS)


def _with_hit_flag(candidates: DataFrame, pairs: DataFrame) -> DataFrame:
    flagged = candidates.join(
        pairs.withColumn("hit", F.lit(True)), ["device", "predicate"], "left"
    )
    return flagged.fillna({"hit": False})


class _PeerGroups:
    """Peer groups of devices with a decision date: global, by product code, and by product code and applicant."""

    def __init__(self, registry: DataFrame, decision_dates: DataFrame):
        code = F.col("productcode")
        group_exprs = {
            _GLOBAL_GROUP: F.lit(""),
            "code": code,
            "applicant": F.concat(code, F.lit("|"), normalized_applicant()),
        }
        members = (
            registry.select(
                F.col("knumber").alias("device"),
                *(expr.alias(kind) for kind, expr in group_exprs.items())
            )
            .unpivot("device", list(group_exprs), *_PEER_GROUP_KEYS)
            .filter("circle IS NOT NULL")
            .distinct()
        )
        self._members = with_global_position(
            skew_join(members, decision_dates, "device"),
            *_PEER_GROUP_KEYS,
            "decided",
            F.desc("device")
        )
        self._dates = decision_dates

    def proposals(
        self, pairs: DataFrame, since: date, until: date = date.max
    ) -> DataFrame:
        """Return ``(device, predicate, list, kind, rank)`` candidates for devices decided in ``(since, until]``.

        Citations made by devices decided after ``since`` are excluded.
        """
        targets = self._members.filter(
            (F.col("decided") > since) & (F.col("decided") <= until)
        )
        candidate_lists = {
            "cited": self._most_cited(targets, pairs, since),
            "latest": self._latest(targets),
        }
        return tagged_union(
            candidate_lists, "list", "device", "predicate", "kind", "rank"
        )

    def _most_cited(
        self, targets: DataFrame, pairs: DataFrame, since: date
    ) -> DataFrame:
        past_members = self._members.filter(F.col("decided") <= since)
        citation_counts = (
            skew_join(pairs, past_members, "device")
            .groupBy(*_PEER_GROUP_KEYS, "predicate")
            .count()
        )
        with_dates = skew_join(
            citation_counts, self._dates.toDF("predicate", "cleared"), "predicate"
        )
        top_cited = _top_n_per_group(
            with_dates, _PEER_GROUP_KEYS, F.desc("count"), F.desc("cleared")
        )
        return skew_join(targets, top_cited, _PEER_GROUP_KEYS).filter(
            "cleared < decided"
        )

    def _latest(self, targets: DataFrame) -> DataFrame:
        """Return the most recent peers decided before each target.

        Members are numbered by group and date, so these peers directly precede the target date's first position.
        """
        group_date_keys = [*_PEER_GROUP_KEYS, "decided"]
        non_global_targets = targets.filter(F.col("kind") != _GLOBAL_GROUP)
        recent_peers = (
            non_global_targets.groupBy(*group_date_keys)
            .agg(F.min("position").alias("first"))
            .withColumn(
                "rank", F.explode(F.sequence(F.lit(1), F.lit(MAX_RECOMMENDATIONS)))
            )
            .withColumn("position", F.col("first") - F.col("rank"))
            .join(
                self._members.drop("decided").withColumnRenamed("device", "predicate"),
                [*_PEER_GROUP_KEYS, "position"],
            )
        )
        return skew_join(
            non_global_targets,
            recent_peers.select(*group_date_keys, "rank", "predicate"),
            group_date_keys,
        )


def _count_hits(
    suggestions: DataFrame,
    candidates: DataFrame,
    pairs: DataFrame,
    decision_dates: DataFrame,
) -> DataFrame:
    same_code = (
        candidates.filter("list = 'latest' AND kind = 'code'")
        .select("device", "predicate")
        .distinct()
    )
    with_dates = skew_join(
        same_code, decision_dates.toDF("predicate", "cleared"), "predicate"
    )
    suggestions_by_metric = {
        "hits": suggestions,
        "baseline_hits": _top_n_per_group(with_dates, ["device"], F.desc("cleared")),
    }
    hits = tagged_union(suggestions_by_metric, "by", "device", "predicate").join(
        pairs, ["device", "predicate"]
    )
    return hits.agg(
        *(F.count_if(F.col("by") == name).alias(name) for name in suggestions_by_metric)
    )


def recommend(
    registry: DataFrame,
    pairs: DataFrame,
    cutoff: date,
    output: str,
    learning_period: timedelta = LEARNING_PERIOD,
) -> DataFrame:
    """Return up to ten earlier devices for each device decided after ``cutoff``, as ``(device, rank, predicate)``.

    Hit rates come from a backtest: candidates for the devices decided in the ``learning_period`` before the cutoff
    are generated from all citations before that period. A longer period gives more training devices but less
    citation history for their candidates. The final suggestions use all citations up to the cutoff.

    Writes the learned ``rates``, ``suggestions`` and ``metrics`` under ``output``. The metrics compare hits with
    a baseline that suggests the latest devices of the same product code. The target devices' own citations are
    used only for this evaluation.
    """
    pairs = materialize(pairs)
    decision_dates = materialize(get_decision_dates(registry))
    peer_groups = _PeerGroups(registry, decision_dates)
    backtest = _with_hit_flag(
        peer_groups.proposals(pairs, cutoff - learning_period, cutoff), pairs
    )
    # Decimal sums do not depend on row order, so ties are broken deterministically across runs.
    hit_rate = (F.count_if("hit") / (F.count("*") + PRIOR_MISSES)).cast("decimal(8,7)")
    rates = save_table(
        backtest.groupBy(*_RANK_KEYS).agg(hit_rate.alias("rate")), output, "rates"
    )

    candidates = materialize(peer_groups.proposals(pairs, cutoff))
    with_rates = skew_join(candidates, rates, _RANK_KEYS, "left")
    scores = with_rates.groupBy("device", "predicate").agg(F.sum("rate").alias("score"))
    top_candidates = _top_n_per_group(scores, ["device"], F.desc("score")).select(
        "device", "rank", "predicate"
    )
    suggestions = save_table(top_candidates, output, "suggestions")
    report_metrics(_count_hits(suggestions, candidates, pairs, decision_dates), output)
    return suggestions
