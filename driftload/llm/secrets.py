"""Secrets in text, by known forms and by how badly a tokenizer compresses them.

A vocabulary learned from text spends one token on several characters of words
and names in any language, but almost one token on every other character of a
random key. Long strings with few characters a token are reported, unless they
are digests or identifiers, which are random but not secret.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Callable

from pyspark.sql import DataFrame

from driftload.llm.spans import Span, spans_of

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
#: Whole runs of key characters; every long run of hex digits lies inside one.
STRING = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+")
#: Digests by their lengths in hex digits, UUIDs, and plain numbers.
KNOWN = re.compile(r"(?:[0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{56}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{96}|[0-9A-Fa-f]{128}|[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}|[0-9_+/-]+)")
#: How the vocabulary splits text before it looks for tokens.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.cache
def _encoding(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})


def secret_span_finder(vocabulary: str, chars_per_token: float = 1.9) -> Callable[[str], list[Span]]:
    """The function that lists the spans of a text by start, then by kind as in ``KINDS``."""

    def looks_random(string: str) -> bool:
        if KNOWN.fullmatch(string) or not (re.search("[0-9]", string) and re.search("[A-Za-z]", string)):
            return False
        return len(string) < chars_per_token * len(_encoding(vocabulary).encode_ordinary(string))

    def find(text: str) -> list[Span]:
        found: list[Span] = []
        if "=" in text or ":" in text:
            found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
        if "AKIA" in text:
            found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
        strings = list(STRING.finditer(text))
        for s in strings:
            found += [("hex", *m.span()) for m in HEX.finditer(text, *s.span()) if len(m[0]) >= 24]
        known = list(found)
        for s in strings:
            if all(b <= s.start() or s.end() <= a for _, a, b in known) and looks_random(s[0]):
                found.append(("random", *s.span()))
        return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))

    return find


def secrets(docs: DataFrame, vocabulary: str | None = None, chars_per_token: float = 1.9) -> DataFrame:
    """(doc_id, spans) for every row of ``docs`` (doc_id, text, ...), spans as code points with the end left out.

    ``assign`` is a value of 6 or more characters given to a password, secret, token or
    API key, ``access`` a cloud access key, ``hex`` 24 or more hex digits, and ``random`` any
    other string of 20 or more characters, letters and digits, with fewer than
    ``chars_per_token`` characters a token. ``vocabulary`` is a file of token ranks, by default
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names; every worker reads it.
    A null text has no spans.
    """

    def finder():
        path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        return secret_span_finder(path, chars_per_token)

    return spans_of(docs, finder)
