"""Stub model for dry runs and offline use. It summarizes its input and notes that no model was called."""

import json
import math

from turnwire.operators.prompts import LOOKUP_INSTRUCTIONS
from turnwire.services.calling import Pace
from turnwire.services.model import LiveModel


def answer_offline(prompt: str) -> str:
    """Echo the company names for a lookup prompt, or return signal and article counts for an analysis prompt."""
    if prompt.startswith(LOOKUP_INSTRUCTIONS):
        companies = json.loads(prompt.removeprefix(LOOKUP_INSTRUCTIONS))
        return json.dumps(
            [
                {"Symbol": entry["Symbol"], "SearchQuery": entry["Company Name"]}
                for entry in companies
            ]
        )

    context, _, payload = prompt.rpartition("\nDATA: ")
    signals, _ = json.JSONDecoder().raw_decode(payload)
    directions = [str(signal.get("Direction")).lower() for signal in signals]
    article_count = context.count("\n- **")
    return (
        "*No model was consulted for this section.*\n\n"
        f"* Signals: {len(signals)} ({directions.count('up')} up, {directions.count('down')} down)\n"
        f"* Stories in the request: {article_count}"
    )


# Offline responses are free to recompute, so batching is disabled.
OFFLINE_MODEL = LiveModel(answer_offline, Pace(lot_calls=math.inf))
