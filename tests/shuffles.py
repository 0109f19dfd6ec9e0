"""Read shuffle metrics from a query's executed plan."""

from pyspark.sql import DataFrame


def get_shuffle_row_counts(collected_df: DataFrame) -> list[int]:
    """Return the number of rows written by each shuffle of an already collected DataFrame."""
    nodes = [collected_df._jdf.queryExecution().executedPlan().executedPlan()]
    counts = []
    for node in nodes:
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return counts
