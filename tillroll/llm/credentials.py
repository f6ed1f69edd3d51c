"""Detect leaked credentials, including those that can only be identified by the proximity of their components.

Detectors match identifiers, secrets and endpoints. Strong matches are always reported. A weak match, such as a user
name, a URL or a high-entropy string, is reported only if it is linked: an interval join within each scope links
secrets to nearby identifiers or endpoints. A scope is a paragraph, so the join is local to the task that reads the
document and the scan needs no shuffle.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillroll.llm.batches import prepare_workers
from tillroll.llm.corpus import text_or_empty

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
LINK_DISTANCE = 200

_SCOPE_BREAK = re.compile(r"\n[ \t\r]*\n")
_FINDINGS = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "role": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "linked": pa.bool_(),
        }
    )
)


@dataclass(frozen=True)
class Detector:
    """Regex detector for one kind of credential component.

    The detected value is the pattern's last capture group, or the whole match if there are no groups. It must meet
    ``min_length`` and ``min_entropy`` (bits per character). Matches are leftmost and non-overlapping. The pattern must
    behave the same in Python and in RE2, which is used to prefilter the texts.
    """

    kind: str
    role: str
    pattern: str
    strong: bool = False
    min_length: int = 1
    min_entropy: float = 0.0

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each detected value."""
        return (match.span(match.re.groups) for match in self.matches(text))

    def matches(self, text: str) -> Iterator[re.Match]:
        """Yield each regex match whose value meets the length and entropy thresholds."""
        pattern = re.compile(self.pattern, re.ASCII)
        for match in pattern.finditer(text):
            value = match[pattern.groups]
            if len(value) >= self.min_length and (
                not self.min_entropy or _entropy(value) >= self.min_entropy
            ):
                yield match


_ASSIGNED_VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        "(?i)(?:password|passwd|secret|token|api_?key)" + _ASSIGNED_VALUE,
        True,
        min_length=6,
    ),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}", True),
    Detector("hex", SECRET, "[0-9a-f]{24,}", True),
    Detector(
        "account",
        IDENTIFIER,
        "(?i)(?:user(?:_?name)?|login|(?:client|account|key)_?id)" + _ASSIGNED_VALUE,
    ),
    Detector(
        "passphrase",
        SECRET,
        "(?i)(?:pass(?:word|wd|phrase)?|pwd|secret|token|key|auth)" + _ASSIGNED_VALUE,
    ),
    Detector("url_password", SECRET, r"://[\w.%-]*:([^\x00-\x20/@]+)@"),
    Detector("random", SECRET, "[A-Za-z0-9+/]{32,}={0,2}", min_entropy=4.2),
    Detector(
        "url",
        ENDPOINT,
        r"://(?:[^\x00-\x20/@]+@)?([A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?)",
    ),
    Detector(
        "host",
        ENDPOINT,
        r"""(?i)(?:host(?:name)?|server|endpoint)["']?\x20*[:=]\x20*["']?([\w-]+\.[\w.-]*\w)""",
    ),
)


class _CredentialMatch(NamedTuple):
    start: int
    detector: int
    end: int
    reported: tuple[int, int]


def find_credentials(
    documents: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    link_distance: int = LINK_DISTANCE,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``findings`` array with each reported match's ``kind``, ``role``, ``start``, ``end`` and ``linked`` flag.

    A secret is linked to an identifier or endpoint at most ``link_distance`` code points away, unless a blank line
    separates them. Offsets are in code points and end-exclusive. Findings are sorted by start, then by detector order.
    A weak match is dropped if an earlier detector matched the same span. With ``whole_matches``, a strong finding
    covers the full regex match, such as the key and operator before an assigned value. This does not affect linking.

    Each row is scanned independently and in full, so duplicate rows get the same findings and null or empty texts get
    none. Other columns are preserved, but an existing ``findings`` column is replaced. Empty input gives empty output.
    """
    prepare_workers(documents.sparkSession)

    @F.arrow_udf(from_arrow_type(_FINDINGS))
    def scan(texts: pa.Array) -> pa.Array:
        detector_masks = [
            pc.match_substring_regex(texts, detector.pattern) for detector in detectors
        ]
        candidate_mask = np.column_stack(
            [mask.to_numpy(zero_copy_only=False) for mask in detector_masks]
        )
        findings = [[]] * len(texts)
        for row in np.flatnonzero(candidate_mask.any(axis=1)):
            candidate_detectors = [
                detectors[index] for index in np.flatnonzero(candidate_mask[row])
            ]
            findings[row] = _scan_text(
                texts[row].as_py(), candidate_detectors, link_distance, whole_matches
            )
        return pa.array(findings, _FINDINGS)

    return documents.withColumn("findings", scan(text_or_empty()))


def format_spans(findings: Column) -> Column:
    """Format findings as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            findings, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def _scan_text(
    text: str, detectors: Sequence[Detector], link_distance: int, whole_matches: bool
) -> list[tuple]:
    matches, seen_spans = [], set()
    for index, detector in enumerate(detectors):
        for match in detector.matches(text):
            start, end = span = match.span(match.re.groups)
            if detector.strong or span not in seen_spans:
                seen_spans.add(span)
                matches.append(
                    _CredentialMatch(
                        start,
                        index,
                        end,
                        match.span() if whole_matches and detector.strong else span,
                    )
                )
    matches.sort()
    secrets = [m for m in matches if detectors[m.detector].role == SECRET]
    non_secrets = [m for m in matches if detectors[m.detector].role != SECRET]
    scope_bounds = [
        0,
        *(separator.end() for separator in _SCOPE_BREAK.finditer(text)),
        len(text) + 1,
    ]
    linked = {*_find_linked_matches(secrets, non_secrets, scope_bounds, link_distance)}
    linked.update(
        _find_linked_matches(non_secrets, secrets, scope_bounds, link_distance)
    )
    return [
        (
            detectors[m.detector].kind,
            detectors[m.detector].role,
            *m.reported,
            m in linked,
        )
        for m in sorted(matches, key=lambda m: (m.reported[0], m.detector))
        if detectors[m.detector].strong or m in linked
    ]


def _find_linked_matches(
    matches: list[_CredentialMatch],
    candidates: list[_CredentialMatch],
    scope_bounds: list[int],
    distance: int,
) -> Iterator[_CredentialMatch]:
    """Yield matches within ``distance`` of a same-scope candidate: an interval semi-join that builds no pairs."""
    starts = [candidate.start for candidate in candidates]
    max_ends = list(accumulate((candidate.end for candidate in candidates), max))
    for match in matches:
        scope = bisect_right(scope_bounds, match.start)
        num_eligible = bisect_left(
            starts, min(match.end + distance + 1, scope_bounds[scope])
        )
        if num_eligible and max_ends[num_eligible - 1] >= max(
            match.start - distance, scope_bounds[scope - 1]
        ):
            yield match


def _entropy(value: str) -> float:
    return -sum(
        count * math.log2(count / len(value)) for count in Counter(value).values()
    ) / len(value)
