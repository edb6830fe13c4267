"""Credentials in texts: fixed patterns, and strings that nothing near explains.

A long string close to a word like "password" is compressed with zstandard
together with the text around it and a dictionary of common identifiers. If it
adds nearly as many bytes as it has, it repeats neither and is taken for a key.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession

from galley.llm import text as tx
from galley.sources.tables import read_table

Span = tuple[int, int, str]

# An assigned value counts from 12 characters; a shorter one still uses up its text.
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.IGNORECASE | re.ASCII)
MIN_ASSIGNED = 12
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "novel")

SENSITIVE = r"passw(?:or)?d|passphrase|pwd|secret|token|api[ _-]?key|credential|bearer|private[ _-]?key|authorization"
SENSITIVE_WORD = re.compile(SENSITIVE, re.IGNORECASE | re.ASCII)
# Characters after each sensitive word in which a key may start.
REACH = 60
MIN_CANDIDATE = 12
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=~!@$%^*-]{{{MIN_CANDIDATE},}}")
NEIGHBOURHOOD = 300
# Bytes that a candidate adds to the compressed text, as a share of its own length.
MIN_NOVELTY = 0.9
# Texts without any of these have no span of any kind.
ANY = rf"(?i:{SENSITIVE}|api_?key|passwd)|AKIA[A-Z0-9]{{14}}|[0-9a-f]{{16}}"

# Names that surround credentials in code and settings; strings made of them are no keys.
IDENTIFIERS = """
access_token refresh_token client_secret client_id api_key apikey secret_key private_key public_key password
passphrase username user_name credentials authorization authentication bearer basic session_id request_id
environment variable configuration settings default example placeholder changeme your-password-here
function return const string static public private class import export require module package version
localhost development production staging database connection postgres mysql mongodb redis server host port
document.getElementById process.env os.environ application/json content-type user-agent http https www
0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 1234567890 qwertyuiop xxxxxxxxxxxxxxxx
"""

SCHEMA = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_novel long"


@cache
def _compressor() -> zstandard.ZstdCompressor:
    names = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=9, dict_data=names, write_content_size=False)


def novelty(candidate: str, around: str) -> float:
    """Bytes that ``candidate`` adds to the compressed surroundings, per byte of its own."""
    size = lambda text: len(_compressor().compress(text.encode()))
    return (size(f"{around} {candidate}") - size(around)) / len(candidate.encode())


def base_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns as (start, end, kind), in order."""
    found = [(*m.span(), "assign") for m in ASSIGNED.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return ordered(found)


def novel_spans(text: str, known: list[Span]) -> list[Span]:
    """Incompressible strings of letters and digits near a sensitive word that
    do not touch a known span."""
    found: list[Span] = []
    measured = set()
    for word in SENSITIVE_WORD.finditer(text):
        # Far enough to recognise a string that starts at the last character in reach.
        for near in CANDIDATE.finditer(text, word.start(), word.end() + REACH + MIN_CANDIDATE - 1):
            if near.start() in measured:
                continue
            measured.add(near.start())
            m = CANDIDATE.match(text, near.start())
            start, end = m.span()
            if (not re.search("[0-9]", m[0]) or not re.search("[A-Za-z]", m[0])
                    or found and start < found[-1][1] or any(a < end and start < b for a, b, _ in known)):
                continue
            around = text[max(0, start - NEIGHBOURHOOD):start] + text[end:end + NEIGHBOURHOOD]
            if novelty(m[0], around) >= MIN_NOVELTY:
                found.append((start, end, "novel"))
    return found


def ordered(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def all_spans(text: str) -> tuple[list[Span], list[Span]]:
    """The spans of the fixed patterns, and those together with the novel ones."""
    base = base_spans(text)
    return base, ordered(base + novel_spans(text, base))


def secret_report(docs: DataFrame) -> DataFrame:
    """One row per document: spans per kind, all spans as ``kind:start:end`` (code
    points, end exclusive) and a digest of those of the fixed patterns.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null and
    empty texts have no spans; repeated rows give repeated results.
    """
    return docs.select("doc_id", "text").mapInArrow(_report, SCHEMA)


def _suspects(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Numbers and texts of the rows that may have spans."""
    hits = pc.fill_null(pc.match_substring_regex(texts, ANY), False)
    rows = pc.indices_nonzero(hits)
    return zip(rows.to_pylist(), texts.take(rows).to_pylist())


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digest = lambda spans: hashlib.sha256(_joined(spans).encode()).hexdigest()
    nothing = [0, 0, 0, digest([]), "", 0]
    for chunk in tx.chunks(batches):
        rows = [nothing] * chunk.num_rows
        for row, text in _suspects(chunk.column("text")):
            base, every = all_spans(text)
            n = [sum(kind == k for *_, kind in every) for k in KINDS]
            rows[row] = [*n[:3], digest(base), _joined(every), n[3]]
        names = [field.split()[0] for field in SCHEMA.split(", ")[1:]]
        yield pa.RecordBatch.from_pydict({"doc_id": chunk.column("doc_id"), **dict(zip(names, zip(*rows)))})


def without_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every found span replaced by ``mask`` in ``text``, and with
    all other columns and rows as they are."""
    return docs.mapInArrow(_masked(mask), docs.schema)


def _masked(mask: str) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in tx.chunks(batches):
            texts = chunk.column("text")
            changed = {row: masked(text, mask) for row, text in _suspects(texts)}
            flags = pa.array([row in changed for row in range(len(texts))])
            texts = pc.replace_with_mask(texts, flags, pa.array(changed.values(), texts.type))
            yield chunk.set_column(chunk.schema.get_field_index("text"), "text", texts)
    return run


def masked(text: str, mask: str) -> str:
    """``text`` with each run of overlapping spans replaced by ``mask``."""
    parts, at = [], 0
    for start, end, _ in all_spans(text)[1]:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secret report of the whole ``documents`` table."""
    return secret_report(read_table(spark, root, "documents"))
