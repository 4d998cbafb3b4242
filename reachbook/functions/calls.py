"""Business rules for classifying calls by direction, outcome and team."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, substring, when

from reachbook.functions.text import null_to_blank, starts_with_normalized


@dataclass(frozen=True)
class CallRules:
    """Rules for interpreting dialler codes. Nulls count as empty strings, so no rule returns null.

    Attributes:
        outbound_prefix: action code prefix for outbound calls, ignoring case and padding.
        promise_code: result code prefix for a promise to pay, matched exactly.
        team_prefixes: team names, matched as prefixes of agent names, ignoring case and
            padding. No separator is needed, so an agent called Craig is in team CR.
        default_team: the team assigned when no prefix matches.
    """

    outbound_prefix: str = "T"
    promise_code: str = "PP"
    team_prefixes: tuple[str, ...] = ("GC", "CR")
    default_team: str = "HD"

    @property
    def teams(self) -> tuple[str, ...]:
        """All teams, in report order."""
        return (self.default_team, *self.team_prefixes)

    def direction(self, action_type: Column | str) -> Column:
        """Return ``OB`` for an outbound call and ``IB`` otherwise."""
        return when(
            starts_with_normalized(action_type, self.outbound_prefix), "OB"
        ).otherwise("IB")

    def result_code(self, result_type: Column | str) -> Column:
        """Extract the prefix that identifies the call's outcome, preserving case and whitespace."""
        return substring(null_to_blank(result_type), 1, len(self.promise_code))

    def is_promise(self, result_type: Column | str) -> Column:
        """Return whether the call ended in a promise to pay."""
        return null_to_blank(result_type).startswith(self.promise_code)

    def team(self, name: Column | str) -> Column:
        """Return the team whose prefix matches ``name``, or the default team."""
        team_matches = [
            when(starts_with_normalized(name, team), team)
            for team in self.team_prefixes
        ]
        return coalesce(*team_matches, lit(self.default_team))


DEFAULT_CALL_RULES = CallRules()
