"""Explicit schemas of the input tables.

Reading with a declared schema avoids footer inference over many files and pins the
types every operator relies on (timestamps without zone, 16-bit members, binary
statement ids).
"""

from __future__ import annotations


def _ddl(*parts: str) -> str:
    return ", ".join(parts)


def _bigints(names: str) -> str:
    return ", ".join(f"{n} BIGINT" for n in names.split())


STMT_SNAPSHOTS = _ddl(
    "hostname STRING, ts TIMESTAMP_NTZ, member SMALLINT, section_type STRING, stmt_type_id STRING",
    "executable_id BINARY, insert_timestamp TIMESTAMP_NTZ, stmt_text STRING",
    _bigints("num_executions num_exec_with_metrics prep_time stmt_exec_time total_act_time "
             "total_act_wait_time total_cpu_time pool_read_time pool_write_time direct_read_time "
             "direct_write_time lock_wait_time log_disk_wait_time total_section_sort_time "
             "total_section_sort_proc_time total_section_sorts total_sorts sort_overflows "
             "total_hash_joins hash_join_overflows total_hash_grpbys hash_grpby_overflows rows_read "
             "rows_returned rows_modified rows_inserted rows_updated rows_deleted pool_data_l_reads "
             "pool_data_p_reads pool_index_l_reads pool_index_p_reads pool_temp_data_l_reads "
             "pool_temp_index_l_reads pool_temp_xda_l_reads direct_reads direct_writes lock_waits "
             "lock_escals deadlocks lock_timeouts total_section_time total_section_proc_time "
             "total_col_time query_cost_estimate max_coord_stmt_exec_time"),
    "max_coord_stmt_exec_time_args STRING, landed_at TIMESTAMP_NTZ",
)

TABLE_SNAPSHOTS = _ddl(
    "hostname STRING, ts TIMESTAMP_NTZ, member SMALLINT, tabschema STRING, tabname STRING",
    "data_partition_id INT, tab_type STRING",
    _bigints("tab_file_id tbsp_id index_tbsp_id long_tbsp_id table_scans rows_read rows_inserted "
             "rows_updated rows_deleted overflow_accesses overflow_creates page_reorgs lock_wait_time "
             "lock_wait_time_global lock_waits lock_escals lock_escals_global stats_rows_modified"),
    "landed_at TIMESTAMP_NTZ",
)

DB_SNAPSHOTS = _ddl(
    "hostname STRING, ts TIMESTAMP_NTZ, member SMALLINT, db_name STRING",
    _bigints("rows_read rows_returned rows_modified pool_data_l_reads pool_data_p_reads "
             "pool_index_l_reads pool_index_p_reads pool_col_l_reads pool_col_p_reads "
             "pool_async_data_reads pool_async_index_reads pool_async_col_reads pool_temp_data_l_reads "
             "total_rqst_time total_wait_time client_idle_wait_time total_act_time total_act_wait_time "
             "pool_read_time pool_write_time direct_read_time direct_write_time log_disk_wait_time "
             "lock_wait_time total_compile_time total_compile_proc_time total_compilations "
             "total_section_time total_section_proc_time total_section_sort_time "
             "total_section_sort_proc_time total_section_sorts total_sorts sort_overflows "
             "total_hash_joins hash_join_overflows total_hash_grpbys hash_grpby_overflows "
             "total_app_commits total_app_rollbacks deadlocks lock_timeouts lock_waits lock_escals "
             "pkg_cache_inserts pkg_cache_lookups num_log_buffer_full log_write_time num_log_write_io "
             "cur_commit_disk_log_reads cur_commit_total_log_reads cur_commit_log_buff_log_reads "
             "log_hadr_wait_time log_hadr_waits_total appls_cur_cons idle_connections connections_top "
             "sort_heap_allocated sort_heap_top sort_shrheap_top num_locks_held num_locks_waiting "
             "active_sorts hadr_log_gap heartbeat_missed primary_log_pos standby_log_pos"),
    "hadr_connect_status STRING, last_backup TIMESTAMP_NTZ, landed_at TIMESTAMP_NTZ",
)

BUFFERPOOL_SNAPSHOTS = _ddl(
    "hostname STRING, ts TIMESTAMP_NTZ, member SMALLINT, bp_name STRING",
    _bigints("bp_cur_buffsz pool_data_l_reads pool_data_p_reads pool_temp_data_l_reads "
             "pool_temp_data_p_reads pool_index_l_reads pool_index_p_reads pool_temp_index_l_reads "
             "pool_temp_index_p_reads pool_async_data_reads pool_async_index_reads block_ios "
             "pages_from_block_ios vectored_ios pages_from_vectored_ios pool_lsn_gap_clns "
             "pool_drty_pg_steal_clns pool_drty_pg_thrsh_clns"),
    "landed_at TIMESTAMP_NTZ",
)

AUDIT_LINES = ("line_id BIGINT, server_name STRING, instance_name STRING, instance_version STRING, "
               "audit_runtime TIMESTAMP_NTZ, file_name STRING, line_no BIGINT, line STRING")

AUDIT_CATEGORIES = ("rubriekid INT, rubrieknaam STRING, delfilenaam STRING, delplusfilenaam STRING, "
                    "dsi_tabnaam STRING, dso_tabnaam STRING, dwh_tabnaam STRING, contains_lobs INT")

AUDIT_RULES = ("rubriekid INT, rule_kind STRING, filtersubid INT, actief INT, description STRING, "
               "rule_text STRING")

AUDIT_PHASES = "host STRING, instance STRING, phase STRING, auditrun_ts TIMESTAMP_NTZ, logged_at TIMESTAMP_NTZ"

POLICY_ROWS = ("side STRING, databasename STRING, auditpolicyid BIGINT, auditpolicyname STRING, "
               "objectschema STRING, objectname STRING, auditstatus STRING, contextstatus STRING, "
               "validatestatus STRING, checkingstatus STRING, secmaintstatus STRING, "
               "objmaintstatus STRING, sysadminstatus STRING, executestatus STRING, errortype STRING, "
               "objecttype STRING, subobjecttype STRING")

CATALOG_COLUMNS = ("databasename STRING, tabschema STRING, tabname STRING, tab_type STRING, "
                   "compression STRING, avgrowsize INT, pctpagessaved INT, colno INT, colname STRING, "
                   "typeschema STRING, typename STRING, length INT, scale INT, nulls STRING, "
                   "inline_length INT, pctencoded INT, colcard BIGINT, source_typename STRING, "
                   "source_length INT")

CATALOG_INDEXES = ("databasename STRING, indschema STRING, indname STRING, tabschema STRING, "
                   "tabname STRING, uniquerule STRING, avgleafkeysize INT, clusterfactor DOUBLE, "
                   "index_columns ARRAY<STRUCT<colname: STRING, colseq: INT, colorder: STRING>>")

PLAN_STREAMS = ("databasename STRING, explain_requester STRING, explain_time TIMESTAMP_NTZ, "
                "operator_id INT, operator_type STRING, object_name STRING, total_cost DOUBLE, "
                "target_id INT, stream_count DOUBLE, actual_rows DOUBLE")

SCHEMAS = {
    "stmt_snapshots": STMT_SNAPSHOTS,
    "table_snapshots": TABLE_SNAPSHOTS,
    "db_snapshots": DB_SNAPSHOTS,
    "bufferpool_snapshots": BUFFERPOOL_SNAPSHOTS,
    "audit_lines": AUDIT_LINES,
    "audit_categories": AUDIT_CATEGORIES,
    "audit_rules": AUDIT_RULES,
    "audit_phases": AUDIT_PHASES,
    "policy_rows": POLICY_ROWS,
    "catalog_columns": CATALOG_COLUMNS,
    "catalog_indexes": CATALOG_INDEXES,
    "plan_streams": PLAN_STREAMS,
}
