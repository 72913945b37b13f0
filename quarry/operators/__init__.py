"""Operators over DataFrames: dense ids, reports, change replay, normalisation and sinks."""

from quarry.operators.changes import (
    apply_changes,
    changes_per_name,
    classify_params,
    rejected_lines,
    replay,
)
from quarry.operators.history import change_history
from quarry.operators.ids import (
    assign_dense_ids,
    assign_dense_ids_with_count,
    assign_ids_by_file,
    running_offsets,
)
from quarry.operators.normalize import dimension_ids, lookup_ids
from quarry.operators.reports import (
    distinct_values,
    filter_at_max,
    filter_expression,
    frequency_rows,
    frequency_values,
    grouped_summary,
    join_dimension_average,
    join_extremes,
    join_pairs,
    numeric_summary,
    pair_weighted_average,
    top_k,
)
from quarry.operators.sinks import (
    append_rows,
    create_table,
    export_json_arrays,
    export_json_list,
    export_json_object,
    export_json_records,
    json_array_lines,
    json_object_lines,
    replace_rows,
    write_table,
)

__all__ = [
    "append_rows",
    "apply_changes",
    "assign_dense_ids",
    "assign_dense_ids_with_count",
    "assign_ids_by_file",
    "change_history",
    "changes_per_name",
    "classify_params",
    "create_table",
    "dimension_ids",
    "distinct_values",
    "export_json_arrays",
    "export_json_list",
    "export_json_object",
    "export_json_records",
    "filter_at_max",
    "filter_expression",
    "frequency_rows",
    "frequency_values",
    "grouped_summary",
    "join_dimension_average",
    "join_extremes",
    "join_pairs",
    "json_array_lines",
    "json_object_lines",
    "lookup_ids",
    "numeric_summary",
    "pair_weighted_average",
    "rejected_lines",
    "replace_rows",
    "replay",
    "running_offsets",
    "top_k",
    "write_table",
]
