"""Domain-free DataFrame building blocks: joins, reshaping, shares, buckets, sampling, top-k."""

from soundcheck.operators.buckets import histogram, quantile_bucket
from soundcheck.operators.joins import as_of_join, band_join, lookup, mark_join
from soundcheck.operators.reshape import (
    dense_crosstab,
    dense_grid,
    order_by_domain,
    pivot_sum,
    reindex_domain,
    union_tagged,
    unpivot_measures,
)
from soundcheck.operators.sampling import sample_n
from soundcheck.operators.topk import last_n, top_k, top_k_per_group
from soundcheck.operators.windows import over_index, pct_vs_mean, share_of_total, share_within

__all__ = [
    "as_of_join",
    "band_join",
    "dense_crosstab",
    "dense_grid",
    "histogram",
    "last_n",
    "lookup",
    "mark_join",
    "order_by_domain",
    "over_index",
    "pct_vs_mean",
    "pivot_sum",
    "quantile_bucket",
    "reindex_domain",
    "sample_n",
    "share_of_total",
    "share_within",
    "top_k",
    "top_k_per_group",
    "union_tagged",
    "unpivot_measures",
]
