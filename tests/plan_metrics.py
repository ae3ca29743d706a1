"""What the steps of a query that has run have counted."""

from __future__ import annotations

from pyspark.sql import DataFrame


def counted(df: DataFrame, step: str, metric: str) -> int:
    """Sum of a metric over the steps of that name in the plan of ``df``, which is run for it; steps used again count once."""
    execution = df._jdf.queryExecution()
    execution.executedPlan().executeCollect()
    total, plans = 0, [execution.executedPlan()]
    while plans:
        plan = plans.pop()
        name = plan.nodeName()
        if name == "AdaptiveSparkPlan":
            plans.append(plan.executedPlan())
        elif name.endswith("QueryStage"):
            plans.append(plan.plan())
        elif not name.startswith("Reused"):
            total += plan.metrics().apply(metric).value() if name == step else 0
            plans += [plan.children().apply(i) for i in range(plan.children().size())]
    return total
