"""Reference SQL (DuckDB dialect) for the jobs, used to test them.

Each ``sql/<name>.sql`` file computes one relation; a ``-- needs:`` line
names the relations it reads besides the stored tables. :func:`compose`
turns a relation and its dependencies into one ``WITH`` statement over
views named like the stored tables.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

from verdant.config import RULE_KINDS
from verdant.functions.text import DECIMAL_PATTERN, INTEGER_PATTERN, ISO_DATE_PATTERN

_DIR = Path(__file__).with_name("sql")

# RE2 spelling of the white-space class used for trimming.
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

_RULE_OK = (
    "coalesce(json_type(e) = 'OBJECT' AND json_type(e, '$.field') = 'VARCHAR' "
    "AND json_type(e, '$.operator') = 'VARCHAR' "
    "AND json_type(e, '$.value') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT'), false)"
)


def _kinds_ok() -> str:
    parts = []
    for k in RULE_KINDS:
        parts.append(
            f"(json_type(weather_constraints, '$.{k}') IS NULL OR (json_type(weather_constraints, '$.{k}') = 'ARRAY' "
            f"AND coalesce(list_bool_and(list_transform(json_extract(weather_constraints, '$.{k}[*]'), lambda e: {_RULE_OK})), true)))"
        )
    return "\n  AND ".join(parts)


_PLACEHOLDERS = {
    "{WS}": _WS,
    "{DECIMAL}": DECIMAL_PATTERN,
    "{INTEGER}": INTEGER_PATTERN,
    "{ISODATE}": ISO_DATE_PATTERN,
    "{KINDS_OK}": None,
}


@cache
def _read(name: str) -> tuple[str, tuple[str, ...]]:
    text = (_DIR / f"{name}.sql").read_text()
    needs: tuple[str, ...] = ()
    body = []
    for line in text.splitlines():
        if line.startswith("-- needs:"):
            needs = tuple(x.strip() for x in line[len("-- needs:"):].split(",") if x.strip())
        elif not line.startswith("--"):
            body.append(line)
    sql = "\n".join(body).strip()
    for key, value in _PLACEHOLDERS.items():
        sql = sql.replace(key, _kinds_ok() if value is None else value)
    return sql, needs


def _order(name: str, seen: dict[str, None], swap: dict[str, str]) -> None:
    if name in seen:
        return
    for dep in _read(swap.get(name, name))[1]:
        _order(dep, seen, swap)
    seen[name] = None


def compose(name: str, final: str | None = None, swap: dict[str, str] | None = None) -> str:
    """One statement computing relation ``name`` (or ``final`` over it).

    ``swap`` computes a relation from another file, so that a chain of
    relations can start from a different input (for example readings from
    payloads instead of the hourly feed).
    """
    swap = swap or {}
    seen: dict[str, None] = {}
    _order(name, seen, swap)
    ctes = ",\n".join(f"{n} AS (\n{_read(swap.get(n, n))[0]}\n)" for n in seen)
    return f"WITH {ctes}\n{final or f'SELECT * FROM {name}'}"


_DECISION = "park_id, task_id, schedule_date, recommendation, reason"

# Query name -> (relation, final statement over it[, swapped relations])
# for every job that has a reference statement.
STATEMENTS: dict[str, tuple] = {
    "daily_rollup": ("daily_rollup", None),
    "clean_daily": ("clean_daily", None),
    "impute_median": ("impute_median", None),
    "clip_to_bounds": ("clip_to_bounds", None),
    "find_duplicates": ("find_duplicates", None),
    "flatten_rules": ("flatten_rules", None),
    "build_schedule": ("decisions", f"SELECT {_DECISION} FROM decisions"),
    "decision_audit": (
        "decisions",
        f"SELECT {_DECISION}, CAST(phase AS INTEGER) AS phase, position, CAST(offset_days AS INTEGER) AS offset_days, "
        "rule_field, observed FROM decisions",
    ),
    "site_task_day_grid": ("site_task_day_grid", None),
    "rule_hits": ("rule_hits", "SELECT park_id, forecast_date, task_id, phase, position, holds FROM rule_hits"),
    "rule_skip_if": (
        "rule_phase_winners",
        "SELECT park_id, task_id, schedule_date, position, reason FROM rule_phase_winners WHERE phase = 1",
    ),
    "rule_skip_if_recent": (
        "rule_phase_winners",
        "SELECT park_id, task_id, schedule_date, position, CAST(k AS INTEGER) AS offset_days, "
        "'(Past ' || k || 'd) ' || reason AS reason FROM rule_phase_winners WHERE phase = 2",
    ),
    "rule_require": (
        "rule_phase_winners",
        "SELECT park_id, task_id, schedule_date, position, 'Requirement not met: ' || reason AS reason "
        "FROM rule_phase_winners WHERE phase = 3",
    ),
    "rule_defer_if_upcoming": (
        "rule_phase_winners",
        "SELECT park_id, task_id, schedule_date, position, CAST(k AS INTEGER) AS offset_days, "
        "'(In ' || k || 'd) ' || reason AS reason FROM rule_phase_winners WHERE phase = 4",
    ),
    "neighbour_days": ("neighbour_days", None),
    "hourly_coverage": ("hourly_coverage", None),
    "run_statistics": ("run_statistics", None),
    "scan_sites": ("typed_sites", None),
    "scan_tasks": ("typed_tasks", None),
    "check_rule_json": (
        "rule_document_defects",
        "SELECT task_id, task_name, defect FROM rule_document_defects WHERE defect IS NOT NULL",
    ),
    "check_payload_shape": (
        "classified_payloads", "SELECT payload_id, park_id, reason FROM classified_payloads WHERE reason IS NOT NULL"
    ),
    "payload_to_readings": ("payload_readings", None),
    "scan_daily_checkpoint": ("checkpoint_rows", None),
    "check_types": ("check_types", None),
    "dedupe_keep_last": ("dedupe_keep_last", None),
    "scan_archive_payloads": ("archive_observations", None),
    "irrigation_flag": ("irrigation_flag", None),
    "sink_daily_checkpoint": ("clean_daily", None),
    "schedule_detail": ("schedule_detail", None),
    "report_today": ("report_today", None),
    "report_explorer": ("report_explorer", None),
    "page_records": ("page_records", None),
    "status_mix": ("status_mix", None),
    "status_by_task": ("status_by_task", None),
    "status_by_day": ("status_by_day", None),
    "site_summary": ("site_summary", None),
    "report_overview": ("report_overview", None),
    "status_counts": ("status_counts", None),
    "daily_with_site": ("daily_with_site", None),
    "report_forecast": ("report_forecast", None),
    "list_sites": ("list_sites", None),
    "list_tasks": ("list_tasks", None),
    "default_site": ("default_site", None),
    "check_foreign_keys": ("check_foreign_keys", None),
    "check_constraints": ("check_constraints", None),
    "sites_without_data": ("sites_without_data", None),
    "check_calendar": ("check_calendar", None),
    "quarantine_orphans": ("quarantine_orphans", None),
    "reconcile_row_counts": ("reconcile_row_counts", None),
    "table_census": ("table_census", None),
    "recover_site_ids": ("recover_site_ids", None),
    "seed_reference_tables": ("stored_tasks", None),
    "archive_season_run": (
        "decisions", f"SELECT {_DECISION} FROM decisions",
        {"clean_daily": "archive_daily", "flatten_rules": "flatten_rules_day_spans",
         "rule_candidates": "rule_candidates_ignore_missing"},
    ),
    "scan_sql": ("district_decisions", None),
    "forecast_run": ("decisions", f"SELECT {_DECISION} FROM decisions", {"readings": "payload_readings"}),
    "extract_transform_run": ("clean_daily", None, {"readings": "payload_readings"}),
    "load_from_checkpoint": ("decisions", f"SELECT {_DECISION} FROM decisions", {"clean_daily": "checkpoint_daily"}),
    "refresh_revised_days": ("refreshed_decisions", None, {"known_daily": "merged_known_daily"}),
    "rejected_sites": (
        "known_sites",
        "SELECT park_id, regexp_replace(name, '^{WS}+|{WS}+$', '', 'g') AS name, latitude, longitude, "
        "'coordinates_do_not_parse' AS reason FROM park_sites WHERE park_id NOT IN (SELECT park_id FROM known_sites)",
    ),
    "rejected_checkpoint_lines": ("rejected_checkpoint_lines", None),
    "rejected_archive_payloads": ("rejected_archive_payloads", None),
    "today_headline": (
        "decision_star",
        "SELECT count(*) AS total, count(*) FILTER (WHERE recommendation = 'recommended') AS recommended, "
        "count(*) FILTER (WHERE recommendation = 'deferred') AS deferred, "
        "count(*) FILTER (WHERE recommendation = 'skipped') AS skipped "
        "FROM decision_star WHERE schedule_date = DATE '2025-03-15'",
    ),
    "next_recommended_day": (
        "decision_star",
        "SELECT park_id, task_id, min(schedule_date) AS next_date FROM decision_star "
        "WHERE recommendation = 'recommended' AND schedule_date >= DATE '2025-03-15' GROUP BY park_id, task_id",
    ),
    "task_window_forecast": (
        "decision_star",
        "SELECT park_id, task_id, recommended_days, len(recommended_days) AS recommended_count FROM ("
        "SELECT park_id, task_id, coalesce(list_sort(list_distinct(list(schedule_date) "
        "FILTER (WHERE recommendation = 'recommended'))), []) AS recommended_days FROM decision_star "
        "WHERE schedule_date BETWEEN DATE '2025-03-15' AND DATE '2025-03-28' GROUP BY park_id, task_id)",
    ),
    "blocked_streaks": (
        "decision_star",
        "SELECT park_id, task_id, min(schedule_date) AS start_date, max(schedule_date) AS end_date, "
        "count(*) AS days, count(*) FILTER (WHERE deferred) AS deferred_days, "
        "count(*) FILTER (WHERE NOT deferred) AS skipped_only_days FROM ("
        "SELECT park_id, task_id, schedule_date, deferred, "
        "schedule_date - CAST(row_number() OVER (PARTITION BY park_id, task_id ORDER BY schedule_date) AS INTEGER) AS run "
        "FROM (SELECT park_id, task_id, schedule_date, bool_or(recommendation = 'deferred') AS deferred "
        "FROM decision_star WHERE recommendation IN ('deferred', 'skipped') AND schedule_date IS NOT NULL GROUP BY park_id, task_id, schedule_date)) "
        "GROUP BY park_id, task_id, run",
    ),
    "decision_changes": (
        "decisions",
        "SELECT m.schedule_id, m.park_id, m.task_id, m.schedule_date, m.recommendation AS old_recommendation, "
        "m.reason AS old_reason, d.recommendation AS new_recommendation, d.reason AS new_reason "
        "FROM maintenance_schedule m JOIN decisions d ON d.park_id = m.park_id AND d.task_id = m.task_id "
        "AND d.schedule_date = m.schedule_date "
        "WHERE m.recommendation IS DISTINCT FROM d.recommendation OR m.reason IS DISTINCT FROM d.reason",
    ),
    "build_schedule_day_spans": (
        "decisions", f"SELECT {_DECISION} FROM decisions", {"flatten_rules": "flatten_rules_day_spans"}
    ),
    "build_schedule_ignore_missing": (
        "decisions", f"SELECT {_DECISION} FROM decisions",
        {"filled_daily": "unfilled_daily", "rule_candidates": "rule_candidates_ignore_missing"},
    ),
}


def statement(query: str) -> str:
    """Reference statement of job ``query`` over views named like the stored tables."""
    relation, final, *swap = STATEMENTS[query]
    if final:
        final = final.replace("{WS}", _WS)
    return compose(relation, final, swap[0] if swap else None)
