"""Cut merge chains where their cumulative similarity falls below a threshold.

The edge from a tag to its parent is kept if the tag's *activity* times the edge's similarity meets
the threshold. That product is then propagated to the parent as an ``offer``. A tag's activity is
the minimum offer it receives, or 1 if it receives none. Similarity therefore decays along a chain
until an edge is cut, and a new chain starts above the cut.

Resolving one level at a time would take one Spark job per edge of the longest chain. Instead,
parallel tree contraction (Miller and Reif, 1985) resolves the forest in a logarithmic number of
iterations. An unresolved offer is stored as a ``response``: a function of the activity of a
descendant ``source`` tag. A response is a struct of

* ``cuts``: for each candidate cut point, the cumulative decay ``factor`` up to that point, and the
  resulting ``offer`` if it is the first edge to be cut;
* ``ceiling``: the upper bound that side branches impose on the offer if no edge is cut.

In each iteration, a response is evaluated to an offer if all offers to its source are resolved. If
exactly one is unresolved, the two responses are composed, which doubles the path length covered.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.scores import round_score
from tagloom.operators.graph import iterate_until
from tagloom.sources.scratch import materialize

# Sentinel offer for a cut edge. It exceeds any activity, so it never lowers the minimum.
_NO_OFFER = 2.0


def filter_uncut_edges(parent_edges: DataFrame) -> DataFrame:
    """Return the uncut ``threshold, src, dst, sim`` edges. Each threshold is a separate forest."""
    edge_cols = ["threshold", "src", "dst", "sim"]
    parent_edges = materialize(
        parent_edges.select(*edge_cols).where(_meets_threshold(F.col("sim")))
    )
    initial_response = _make_response(
        F.array(_make_cut(F.col("sim"), F.lit(_NO_OFFER))), F.lit(1.0)
    )
    unresolved = parent_edges.withColumns(
        {
            "offer": F.lit(None).cast("double"),
            "source": F.col("src"),
            "response": initial_response,
        }
    )
    resolved = iterate_until(unresolved, _make_contraction_step(), F.isnotnull("offer"))
    return resolved.where(F.col("offer") < _NO_OFFER).select(*edge_cols)


def _make_contraction_step() -> Callable[[DataFrame, float], DataFrame]:
    """Build the step function that updates each edge's ``offer``, ``source`` and ``response``."""
    response = F.col("response")
    side_offer = F.least("side_offer", F.lit(1.0))
    can_evaluate = F.coalesce("n_open", F.lit(0)) == 0
    can_compose = F.col("n_open") == 1
    composed = _compose_responses(F.col("below.response"), side_offer, response)
    updates = {
        "offer": F.when(can_evaluate, _evaluate_response(response, side_offer)),
        "source": F.when(can_compose, F.col("below.source")).otherwise(F.col("source")),
        "response": F.when(can_compose, composed).when(~can_evaluate, response),
    }
    pruned = _prune_cuts(response)
    is_unresolved = F.isnull("offer")

    def contract(edges: DataFrame, _n_unresolved: float) -> DataFrame:
        incoming = edges.groupBy("threshold", F.col("dst").alias("source")).agg(
            F.min("offer").alias("side_offer"),
            F.count_if(is_unresolved).alias("n_open"),
            F.first(F.when(is_unresolved, F.struct("source", "response")), True).alias(
                "below"
            ),
        )
        return edges.where(~is_unresolved).union(
            edges.where(is_unresolved)
            .join(incoming, ["threshold", "source"], "left")
            .withColumns(updates)
            .withColumn("response", pruned)
            .select(*edges.columns)
        )

    return contract


def _meets_threshold(score: Column) -> Column:
    return round_score(score) >= F.col("threshold")


def _make_cut(factor: Column, offer: Column) -> Column:
    return F.struct(factor.alias("factor"), offer.alias("offer"))


def _make_response(cuts: Column, ceiling: Column) -> Column:
    return F.struct(cuts.alias("cuts"), ceiling.alias("ceiling"))


def _total_decay(response: Column) -> Column:
    return F.element_at(response["cuts"], -1)["factor"]


def _uncut_offer(response: Column, activity: Column) -> Column:
    return F.least(activity * _total_decay(response), response["ceiling"])


def _evaluate_response(response: Column, activity: Column) -> Column:
    """Compute a response's offer given the activity of its source."""
    triggered_cuts = F.filter(
        response["cuts"], lambda cut: ~_meets_threshold(activity * cut["factor"])
    )
    return F.coalesce(
        F.get(triggered_cuts, 0)["offer"], _uncut_offer(response, activity)
    )


def _compose_responses(lower: Column, side_offer: Column, upper: Column) -> Column:
    """Compose two responses that meet at a tag whose other children contribute ``side_offer``."""
    ceiling = F.least(lower["ceiling"], side_offer)

    def propagate_lower_cut(cut: Column) -> Column:
        return _make_cut(
            cut["factor"], _evaluate_response(upper, F.least(cut["offer"], side_offer))
        )

    def rescale_upper_cut(cut: Column) -> Column:
        factor = F.when(
            _meets_threshold(ceiling * cut["factor"]),
            _total_decay(lower) * cut["factor"],
        )
        # If the side branches alone trigger the cut, it applies regardless of the activity.
        return _make_cut(factor.otherwise(0.0), cut["offer"])

    lower_cuts = F.transform(lower["cuts"], propagate_lower_cut)
    upper_cuts = F.transform(upper["cuts"], rescale_upper_cut)
    return _make_response(
        F.concat(lower_cuts, upper_cuts), _uncut_offer(upper, ceiling)
    )


def _prune_cuts(response: Column) -> Column:
    """Drop cuts that can never trigger first, to keep responses small."""

    def can_trigger_first(cut: Column, index: Column) -> Column:
        prev_factor = F.get(response["cuts"], index - 1)["factor"]
        return (index == 0) | (
            _meets_threshold(prev_factor) & (cut["factor"] < prev_factor)
        )

    return _make_response(
        F.filter(response["cuts"], can_trigger_first), response["ceiling"]
    )
