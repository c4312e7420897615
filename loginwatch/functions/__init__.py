"""Column builders shared by batch and streaming operators."""

from loginwatch.functions.text import integer_text, ipv4_number, epoch_seconds_ceil
from loginwatch.functions.rules import home_match, is_home, is_known, verdict, login_kind

__all__ = [
    "integer_text",
    "ipv4_number",
    "epoch_seconds_ceil",
    "home_match",
    "is_home",
    "is_known",
    "verdict",
    "login_kind",
]
