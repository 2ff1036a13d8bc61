"""Log lines: layouts, level tests and the cluster log noise filter."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamfold.functions.text import first_line

APP_LINE = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) (\S+) (.*)$"
SYSLOG_LINE = r"^([A-Z][a-z]{2}) (\d{2}) (\d{2}:\d{2}:\d{2}) (\S+) ([^\s\[]+)\[(\d+)\]: (.*)$"
ACCESS_LINE = (r'^(\S+) - - \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2}) \+0000\] '
               r'"(\S+ \S+ \S+)" (\d{3}) (\d+|-)$')
# Shipper message head: date and time, a space, then the level word.
SHIPPED_HEAD = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) ([A-Za-z]+)(\s|$)"


def extract_fields(message: Column, year_source: Column) -> dict[str, Column]:
    """Parse the first line of a log message by the app, syslog or access layout.

    Returns columns ``layout``, ``log_time``, ``level``, ``status`` and ``text``;
    a line that matches no layout is ``unmatched`` with null fields.
    """
    line = first_line(message)
    is_app = line.rlike(APP_LINE)
    is_syslog = ~is_app & line.rlike(SYSLOG_LINE)
    is_access = ~is_app & ~is_syslog & line.rlike(ACCESS_LINE)
    app_time = F.try_to_timestamp(F.regexp_extract(line, APP_LINE, 1), F.lit("yyyy-MM-dd HH:mm:ss"))
    year = F.substring(year_source, 1, 4)
    sys_text = F.concat_ws(" ", year, F.regexp_extract(line, SYSLOG_LINE, 1),
                           F.regexp_extract(line, SYSLOG_LINE, 2), F.regexp_extract(line, SYSLOG_LINE, 3))
    sys_time = F.try_to_timestamp(sys_text, F.lit("yyyy MMM dd HH:mm:ss"))
    acc_time = F.try_to_timestamp(F.regexp_extract(line, ACCESS_LINE, 2), F.lit("dd/MMM/yyyy:HH:mm:ss"))
    return {
        "layout": (F.when(is_app, "app").when(is_syslog, "syslog").when(is_access, "access")
                   .otherwise("unmatched")),
        "log_time": F.when(is_app, app_time).when(is_syslog, sys_time).when(is_access, acc_time),
        "level": F.when(is_app, F.regexp_extract(line, APP_LINE, 2)),
        "status": F.when(is_access, F.regexp_extract(line, ACCESS_LINE, 4).cast("int")),
        "text": (F.when(is_app, F.regexp_extract(line, APP_LINE, 3))
                 .when(is_syslog, F.regexp_extract(line, SYSLOG_LINE, 7))
                 .when(is_access, F.regexp_extract(line, ACCESS_LINE, 3))),
    }


def level_in(level: Column, *levels: str) -> Column:
    """Exact, case-sensitive level test; null is false."""
    return F.coalesce(level.isin(*levels), F.lit(False))


# Text that marks a cluster log line as an error.
ERROR_MARKERS = ("rror", "xception", "OOMKilled")

# Known noise: cluster log lines containing any of these are never indexed.
NOISE_MARKERS = (
    "No JAAS configuration",
    "error while sniffing nodes",
    "document_missing_exception",
    "pipeline.classpaths",
    "InstanceAlreadyExistsException",
    "metrics-flink-jobs",
    "exceeded the 80 characters length limit and was truncated",
    "Error while reporting metrics",
    "flink-conf.yaml",
    "Loading configuration",
    "PushGateway",
)


def triage_filter(level: Column, container_type: Column, class_name: Column, content: Column) -> Column:
    """Warnings, errors and coordinator rows that look like errors and are not known noise."""
    important = level_in(level, "WARN", "ERROR") | F.coalesce(container_type == "jobmanager", F.lit(False))
    clean_class = F.coalesce(~class_name.contains("xxx"), F.lit(False))
    looks_bad = F.lit(False)
    for marker in ERROR_MARKERS:
        looks_bad = looks_bad | content.contains(marker)
    noisy = F.lit(False)
    for marker in NOISE_MARKERS:
        noisy = noisy | content.contains(marker)
    return important & clean_class & F.coalesce(looks_bad, F.lit(False)) & ~F.coalesce(noisy, F.lit(True))
