"""Build and write the nested JSON quality report for the live and stored profiles."""

import json
import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from itertools import groupby

from pyspark.sql import DataFrame

from lakegate.functions.dates import utc_now
from lakegate.quality.checks import CRITICAL, FAIL, PASS, WARN, WARNING
from lakegate.storage import files

_log = logging.getLogger(__name__)


def build_report(
    checks: DataFrame,
    as_of: datetime | None = None,
    gating: Sequence[str] | None = None,
    paths: Mapping[str, str] | None = None,
) -> dict:
    """Collect and group check results by layer (about a dozen each). Only ``gating`` layers can fail the report."""
    layers = []
    sorted_checks = sorted(
        checks.collect(), key=lambda check: (check.layer_no, check.check_no)
    )
    for layer_name, group in groupby(sorted_checks, key=lambda check: check.layer):
        layer_checks = [check.asDict() for check in group]
        statuses = [check["status"] for check in layer_checks]
        layers.append(
            {
                "layer": layer_name,
                "path": (paths or {}).get(layer_name),
                "status": (
                    FAIL
                    if CRITICAL in statuses
                    else WARN if WARNING in statuses else PASS
                ),
                "row_count": layer_checks[0]["row_count"],
                "columns": layer_checks[0].get("columns"),
                "critical_failures": statuses.count(CRITICAL),
                "warnings": statuses.count(WARNING),
                "checks": [
                    {
                        "name": check["check_name"],
                        **{
                            key: check[key] for key in ("status", "observed", "message")
                        },
                    }
                    for check in layer_checks
                ],
            }
        )
    has_gating_failure = any(
        layer["status"] == FAIL and (gating is None or layer["layer"] in gating)
        for layer in layers
    )
    has_issues = any(layer["status"] != PASS for layer in layers)
    return {
        "generated_at": f"{as_of or utc_now():%Y-%m-%dT%H:%M:%SZ}",
        "overall_status": FAIL if has_gating_failure else WARN if has_issues else PASS,
        "layers": layers,
    }


def write_report(checks: DataFrame, path: str, **options) -> dict:
    """Write the output of ``build_report`` to a single JSON file and return the report."""
    report = build_report(checks, **options)
    files.write_text(
        checks.sparkSession,
        path,
        json.dumps(report, indent=2, ensure_ascii=False) + "\n",
    )
    for layer in report["layers"]:
        for check in layer["checks"]:
            if check["status"] != PASS:
                _log.info(
                    "%s %s is %s. %s",
                    layer["layer"],
                    check["name"],
                    check["status"],
                    check["message"],
                )
    return report
