"""How much a query sends between tasks."""


def rows_shuffled(df):
    """Rows that the plan of ``df`` writes into its shuffles when it runs."""
    df.collect()

    def walk(node):
        kind, metrics = node.getClass().getSimpleName(), node.metrics()
        below = [node.executedPlan()] if kind == "AdaptiveSparkPlanExec" else [node.plan()] if kind.endswith("QueryStageExec") else [node.children().apply(i) for i in range(node.children().size())]
        return (metrics.apply("shuffleRecordsWritten").value() if metrics.contains("shuffleRecordsWritten") else 0) + sum(map(walk, below))

    return walk(df._jdf.queryExecution().executedPlan())
