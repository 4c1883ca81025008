"""DuckDB statements that restate what each report returns, for cross-checks.

Each report with a plain-SQL form has a ``<name>.sql`` file beside its
Spark code.  The statements run over the raw tables registered as views
under their own names (product_master, schedule_lines, schedule_files,
actual_rows, declarations).  ``clean_inputs.sql`` defines the clean master,
clean schedule and totals as common table expressions; a statement either
starts with more CTEs (``, name AS (...)``) or with its final SELECT.

Parameters are written ``$name`` and replaced by SQL text, see ``sql_date``
and friends.
"""

from pathlib import Path
from string import Template

_HERE = Path(__file__).parent
_FOLDERS = [_HERE / "sources", _HERE / "plans", _HERE / "operators"]

LATEST_DAY = "(SELECT max(due_date) FROM clean_schedule)"
FIRST_DAY = "(SELECT min(due_date) FROM clean_schedule)"


def _read(stem: str) -> str:
    for folder in _FOLDERS:
        p = folder / f"{stem}.sql"
        if p.exists():
            return p.read_text()
    raise FileNotFoundError(stem)


def sql_text(value: str | None) -> str:
    return "NULL" if value is None else "'" + value.replace("'", "''") + "'"


def sql_date(value, default: str = LATEST_DAY) -> str:
    return default if value is None else f"DATE '{value}'"


def line_filter(line: str | None, column: str = "line") -> str:
    return "TRUE" if line is None else f"{column} = {sql_text(line)}"


def search_filter(pattern: str | None, *columns: str) -> str:
    if pattern is None or pattern.strip() == "":
        return "TRUE"
    hits = [f"coalesce(regexp_matches({c}, {sql_text(pattern)}, 'i'), false)" for c in columns]
    return "(" + " OR ".join(hits) + ")"


def status_filter(statuses=None) -> str:
    if statuses is None:
        return "status <> 'Sin programación'"
    if not statuses:
        return "TRUE"
    return "status IN (" + ", ".join(sql_text(s) for s in statuses) + ")"


def statement(*parts: str, **params) -> str:
    """The full statement: clean inputs, then the named parts in order."""
    body = "\n".join(_read(p).rstrip().rstrip(";") for p in ("clean_inputs", *parts))
    params.setdefault("totals", "totals")
    return Template(body).safe_substitute({k: str(v) for k, v in params.items()})


PROGRESS = ["progress_detail", "progress_kpis", "progress_by_date", "progress_by_line", "progress_band_counts",
            "quantity_variance_by_product", "overproduction_report", "unplanned_production",
            "plan_by_product_date"]
BACKLOG = ["backlog", "backlog_kpis", "backlog_by_line", "backlog_by_product", "backlog_by_date",
           "top_backlog_products", "fifo_queue", "backlog_drilldown", "backlog_trend", "backlog_age_buckets"]

FOLDED = ["apply_declarations", "upsert_actuals", "declaration_outcome_summary", "declaration_lateness",
          "export_actuals_sheet", "suspect_declared_quantities"]

PLAIN = ["ingest_products", "ingest_schedules", "load_actuals", "master_duplicate_codes", "actuals_key_conflicts",
         "schedule_coverage", "available_dates", "available_lines", "line_name_variants", "unknown_schedule_codes",
         "duplicate_documents", "schedule_date_conflicts", "unresolved_schedule_dates", "invalid_quantities",
         "orphan_actuals", "date_labels", "product_labels", "plant_completion_rollup"]
LISTING = ["bad_schedule_files", "schedule_manifest", "validate_inputs"]

HISTORY = ["daily_board_history", "status_counts_by_day", "line_summary_history"]

FIRST_LINE = "line = (SELECT min(line) FROM clean_master WHERE line IS NOT NULL)"


def progress(part: str, start=None, end=None, line=None) -> str:
    """A progress statement over [start, end] (default: the whole span) and a line."""
    if start is not None and end is None:
        end = start
    return statement("progress_rows", part, start=sql_date(start, FIRST_DAY), end=sql_date(end, LATEST_DAY),
                     line_filter=line_filter(line))


def backlog(part: str, as_of=None, line_filter: str = "TRUE", k: int = 20, start=None, end=None) -> str:
    """A backlog statement for ``as_of`` (default: the latest scheduled day)."""
    return statement("progress_rows", "backlog_rows", part, as_of=sql_date(as_of), line_filter=line_filter,
                     k=k, start=sql_date(start, FIRST_DAY), end=sql_date(end, LATEST_DAY))


def _board(part: str, statuses_filter: bool = True) -> str:
    params = dict(day=LATEST_DAY, line_filter="TRUE", search_filter="TRUE")
    if statuses_filter:
        params["status_filter"] = status_filter()
    return statement("board_rows", part, **params)


def default_statements() -> dict[str, str]:
    """Statements of the reports at their default parameters, keyed by report name."""
    return {
        "daily_board": _board("daily_board"),
        "daily_kpis": _board("daily_kpis"),
        "day_progress_band": _board("day_progress_band"),
        "format_board_report": _board("format_board_report"),
        "daily_line_summary": statement("daily_line_summary", day=LATEST_DAY),
        "search_products": statement("search_products", search_filter="TRUE"),
        **{name: progress(name) for name in PROGRESS},
        **{name: backlog(name) for name in BACKLOG},
        "backlog_line_kpis": backlog("backlog_line_kpis", line_filter=FIRST_LINE),
        "plan_by_product": statement("plan_by_product", day=LATEST_DAY),
        "validate_declarations": statement("declaration_inputs", "validate_declarations"),
        "dedupe_declarations": statement("dedupe_declarations"),
        **{name: statement("declaration_inputs", "declaration_fold", name) for name in FOLDED},
        "record_declarations": statement("declaration_inputs", "declaration_fold", "upsert_actuals"),
        "export_board_csv": _board("export_board_csv"),
        **{name: statement(name) for name in PLAIN},
        **{name: statement("listing", name) for name in LISTING},
        **{name: statement("board_history", name) for name in HISTORY},
        **streamed(),
    }


def streamed() -> dict[str, str]:
    """Statements of the streaming reports: their final state equals the batch
    reports computed over the totals published after all declarations."""
    fold = ("declaration_inputs", "declaration_fold")
    board = dict(day=LATEST_DAY, line_filter="TRUE", search_filter="TRUE", status_filter=status_filter())
    return {
        "stream_schedules": statement("ingest_schedules"),
        "stream_declarations": statement(*fold, "apply_declarations"),
        "stream_declaration_outcomes": statement(*fold, "outcome_counts"),
        "stream_progress": statement(*fold, "progress_rows", "progress_detail", totals="merged",
                                     start=FIRST_DAY, end=LATEST_DAY, line_filter="TRUE"),
        "stream_backlog": statement(*fold, "progress_rows", "backlog_rows", "fifo_queue", totals="merged",
                                    as_of=LATEST_DAY, start=FIRST_DAY, end=LATEST_DAY, line_filter="TRUE"),
        "stream_daily_board": statement(*fold, "board_rows", "daily_board", totals="merged", **board),
    }
