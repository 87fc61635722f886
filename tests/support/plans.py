"""Read physical plans."""

import re
from collections import Counter


def get_query_plan(rows, capsys):
    rows.explain("formatted")
    return capsys.readouterr().out


def get_shuffled_columns(plan):
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    ]


def find_table_scans(plan, table_name):
    return [
        node
        for node in plan.split("\n\n")
        if re.search(f"Location: .*{table_name}", node)
    ]


def find_executed_nodes(rows, wanted):
    """The nodes of one kind in the plan that ran when ``rows`` was collected."""
    pending = [rows._jdf.queryExecution().executedPlan()]
    while pending:
        node = pending.pop()
        kind, children = node.getClass().getSimpleName(), node.children()
        if kind == "AdaptiveSparkPlanExec":
            pending.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            pending.append(node.plan())
        elif kind == wanted:
            yield node
        pending += [children.apply(index) for index in range(children.size())]


def sum_scan_metrics(rows, column):
    """The metrics, added up, of the file scans that read ``column`` when ``rows`` was collected."""
    totals = Counter()
    for node in find_executed_nodes(rows, "FileSourceScanExec"):
        if column in node.schema().fieldNames():
            totals.update(
                {
                    name: node.metrics().apply(name).value()
                    for name in ("numOutputRows", "numFiles")
                }
            )
    return totals


def count_shuffled_rows(rows):
    """The rows that all shuffles wrote when ``rows`` was collected."""
    shuffles = find_executed_nodes(rows, "ShuffleExchangeExec")
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles
    )
