"""Structured Streaming jobs: the detector and the consumers of its verdict records."""
from loginwatch.streaming.corrections import corrected_verdicts, start_correcting_detector
from loginwatch.streaming.consumers import (
    read_session_table,
    read_verdict_stream,
    start_alert_reports,
    start_minute_windows,
    start_session_table,
)

__all__ = [
    "corrected_verdicts",
    "read_session_table",
    "read_verdict_stream",
    "start_alert_reports",
    "start_correcting_detector",
    "start_minute_windows",
    "start_session_table",
]
