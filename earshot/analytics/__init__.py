"""Descriptive analytics over play events.

Most functions take ``by``, the grouping columns. The default is one result per listener; ``by=()``
aggregates across all listeners. They accept raw plays as well as rows pre-aggregated by
:func:`earshot.operators.plays.aggregate_plays`.
"""

LISTENER_KEYS = ("listener_id",)
