"""Detect credentials in text using regex patterns and a context-aware, compression-based novelty score."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    desc,
    explode,
    lit,
    regexp_extract_all,
)

from shelfcast.llm.frames import (
    ID_COLUMNS,
    map_texts,
    broadcast_with_worker_cache,
    text_or_empty,
)
from shelfcast.llm.spelling import (
    count_letter_ngrams,
    random_entropy_bits,
    bigram_code_bits,
)

MIN_NOVELTY = 0.75
DICTIONARY_IDENTIFIERS = 2000
PLACEHOLDER = "[SECRET]"

# Maps each kind to (regex capturing the value, minimum value length). Entry order breaks ties in the results.
_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
PATTERN_KINDS = tuple(_PATTERNS)

# Credential keywords, URL usernames and service-specific key prefixes.
_SENSITIVE_CONTEXT_PATTERN = (
    r"(?i:passw|passphrase|pwd|secret|token|key|credential|\bauth|bearer|signature|session)"
    r"|://[^\s/:]{1,64}:"
    r"|\b(?:gh[pousr]_|glpat-|[sr]k[-_]|xox[abpr]-|AIza|eyJ)"
)
_TOKEN_PATTERN = r"[A-Za-z0-9+/_-]{16,}={0,2}"
# A value's prefix is a name containing a sensitive keyword, followed by an assignment or, in prose, just whitespace.
_SENSITIVE_NAME_PATTERN = (
    r"(?i:(?:passw(?:or)?d|passphrase|pwd|secret|token|key|credential|\bauth(?:orization)?|bearer|signature|session)"
    r"(?:s|id)?)(?:[A-Z0-9_-][\w-]{0,48})?"
)
_ASSIGNMENT_PATTERN = rf"""{_SENSITIVE_NAME_PATTERN}(?:["']?\]?[ \t]*(?:=>|:=|==(?= )|[:=])[ \t]*|>|(?:\(|["'], *)(?=["']))"""
_VALUE_PREFIX_PATTERN = (
    rf"{_ASSIGNMENT_PATTERN}|{_SENSITIVE_NAME_PATTERN}(?P<blanks>[ \t]+(?:is:?[ \t]+)?)"
)
_QUOTED_VALUE_PATTERN = r"""(["'`])((?:\\.|(?!\1)[^\n])++)\1"""
# An unquoted value ends at the next field, a closing tag, or whitespace, excluding any trailing punctuation.
_VALUE_END_PATTERN = rf"""[;&,][A-Za-z][a-z_]{{2}}[\w ]{{0,32}}=|,["']\w+["']:|</\w+>|["'`]?[)\]}}]?[.,;:]?(?:\s|$)"""
_UNQUOTED_VALUE_PATTERN = rf"(?:(?!{_VALUE_END_PATTERN}|{_ASSIGNMENT_PATTERN})\S)++"
_URL_USER_PATTERN = r"://[^\s/:]*:"
_URL_PASSWORD_PATTERN = rf"{_URL_USER_PATTERN}(?![0-9]{{1,5}}/)((?:(?!://)\S)+)@"
_WORD_PATTERN = r"[(*_]*(?:[A-Z]?(?:[^\W\dA-Z]|['’-])++|[A-Z-]++)[*!?]*"
_KEY_BLOCK_PATTERN = (
    r"(?s)-----BEGIN [A-Z0-9 ]*KEY[A-Z ]*-----((?:(?!-----(?:BEGIN|END)).)*+)-----END"
)
# Base64 of any length, either on its own line (including in a string literal) or at the end of a single-line block.
_KEY_LINE_PATTERN = r"(?m)(?:(?:^|\\n)[^\w\n+/]*+| (?=\S+ *\Z))([A-Za-z0-9+/]++={0,2})(?=\\[rn]|[^\w\n]*$)"
_IDENTIFIER_PATTERN = r"\b[A-Za-z][a-z]{1,15}(?:_[a-z]{2,16}|[A-Z][a-z]{2,15}){1,7}\b"

# Words commonly used in identifiers and placeholders near credentials.
_CODE_WORDS = """
    access account address admin api application auth authentication authorization base bearer bucket cache callback
    certificate change check client code config configuration connection context controller create credential current
    data database default delete development directory encrypted endpoint environment error example expired factory
    file from generate get handler hash header here host identifier index insert internal invalid key list load local
    login manager message method name number object options parameter password path placeholder private production
    provider public read refresh replace repository request reset resource response result secret security server
    service session set settings signature storage store string test this timeout token type update user validate
    value variable version with write your
""".split()

# Common English words, to cover letter bigrams that occur in prose but not in identifiers.
_PROSE_WORDS = """
    about after again against almost along already although always among another answer anything around away because
    been before began behind being below between book both brought building business called children city close could
    country course different during each early enough even every eyes family father feeling few find first following
    food found friend full give going good government great group growing half hand happy have head heard help high
    himself home house however human important just keep kind knowledge large later learn leave life light little look
    made making many matter might money morning mother much must myself never night nothing often only open other
    over paper people perhaps place play point power probably question quite rather really right room said school
    several should show small something sound speak still study such system taken talk than that their them there
    these they things think thought three through time today together took toward under until upon usually very walk
    want watch water week well were what when where which while white whole why without woman work world would young
"""

# Shorter values have too little entropy to distinguish a random string from a word.
_MIN_VALUE_LENGTH = 8
# For a word-like value in prose, the detection threshold rises by one bit per character short of this length.
_LONG_WORD_LENGTH = 20

# In characters: the maximum distance from a keyword to a token, and the context per side that primes the compressor.
_MAX_KEYWORD_DISTANCE = 48
_CONTEXT_CHARS = 1024
_COMPRESSION_LEVEL = 19

_RESULT_SCHEMA = (
    "secrets array<struct<kind: string, start: int, end: int>>, redacted_text string"
)

Span = tuple[int, int]


class Secret(NamedTuple):
    kind: str
    start: int
    end: int


def scan_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] | None = None,
    min_novelty: float = MIN_NOVELTY,
    keep: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Detect and redact secrets in the `text` column.

    Each output row has the columns in `keep`; `secrets`, with `kind`, `start` and exclusive `end` in code points,
    ordered by start; and `redacted_text`, in which each span covered by secret values is replaced by a placeholder.

    The kinds `assign` (a name and its value), `access` and `hex` are matched by regex. Other long tokens in a
    sensitive context are candidates, as is the whole value after a sensitive keyword or URL username, including
    punctuation. A candidate is a `novel` secret if its compressed size is at least `min_novelty` times the entropy of
    a random string over its alphabet, with the compressor primed on the surrounding text and on `identifiers` (by
    default the most common in the corpus). A letter bigram model trained on their words must also fail to compress
    it. If a key block contains a secret, all of its lines are reported.

    Null text is treated as empty. Rows are scanned independently, regardless of id or length. Result columns replace
    `keep` columns of the same name. Empty input produces empty output.
    """
    identifiers = (
        find_common_identifiers(docs) if identifiers is None else list(identifiers)
    )
    get_scanner = broadcast_with_worker_cache(
        docs.sparkSession, lambda names: SecretScanner(names, min_novelty), identifiers
    )
    prefilter_pattern = "|".join(
        [
            _SENSITIVE_CONTEXT_PATTERN,
            _URL_USER_PATTERN,
            *(pattern for pattern, _ in _PATTERNS.values()),
        ]
    )

    def scan_batch(texts: pa.StringArray) -> Mapping[str, Sequence]:
        scan_mask = pc.match_substring_regex(texts, prefilter_pattern)
        texts_to_scan = texts.filter(scan_mask).to_pylist()
        findings = [get_scanner().scan(text) for text in texts_to_scan]
        redacted = pa.array(map(_redact, texts_to_scan, findings), pa.string())
        findings_iter = iter(findings)
        return {
            "secrets": [
                next(findings_iter) if was_scanned else []
                for was_scanned in scan_mask.to_pylist()
            ],
            "redacted_text": pc.replace_with_mask(texts, scan_mask, redacted),
        }

    return map_texts(docs, scan_batch, _RESULT_SCHEMA, keep)


def find_common_identifiers(
    docs: DataFrame, count: int = DICTIONARY_IDENTIFIERS
) -> list[str]:
    """Return the top `count` snake_case and camelCase names by document frequency. Only word-like names qualify."""
    texts = docs.select(text_or_empty().alias("text")).filter(
        col("text").rlike("[A-Z_](?<=[a-z].)")
    )
    names = explode(
        array_distinct(regexp_extract_all("text", lit(_IDENTIFIER_PATTERN), 0))
    ).alias("name")
    ranked = texts.select(names).groupBy("name").count().orderBy(desc("count"), "name")
    return [row.name for row in ranked.limit(count).collect()]


class SecretScanner:
    """Scans individual texts for secrets using a compressor primed with a dictionary of identifiers."""

    def __init__(
        self, identifiers: Sequence[str], min_novelty: float = MIN_NOVELTY
    ) -> None:
        case_variants = [
            "_".join(_CODE_WORDS),
            "_".join(_CODE_WORDS).upper(),
            "".join(map(str.title, _CODE_WORDS)),
        ]
        content = " ".join([*reversed(identifiers), *case_variants]).encode()
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(_COMPRESSION_LEVEL)
        self._compress = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, dictionary, write_content_size=False
        ).compress
        self._letters = count_letter_ngrams(content.decode() + _PROSE_WORDS)
        self._min_novelty = min_novelty

    def scan(self, text: str) -> list[Secret]:
        pattern_matches = [
            Secret(kind, *match.span())
            for kind, (pattern, min_length) in _PATTERNS.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= min_length
        ]
        return sorted(
            [*pattern_matches, *self._novel(text, pattern_matches)],
            key=lambda secret: secret.start,
        )

    def novelty(self, candidate: str, context: str) -> float:
        """Return the compressed bits that `candidate` adds to `context`, as a fraction of its random-string entropy."""
        added_bytes = len(self._compress((context + candidate).encode())) - len(
            self._compress(context.encode())
        )
        return 8 * added_bytes / random_entropy_bits(candidate)

    def _novel(self, text: str, pattern_matches: Sequence[Secret]) -> list[Secret]:
        key_blocks = [block.span(1) for block in re.finditer(_KEY_BLOCK_PATTERN, text)]
        value_spans = dict(_find_value_spans(text))
        candidates = {
            *value_spans,
            *_find_token_spans(text, _spans_to_mask(key_blocks, len(text))),
        }
        is_matched = _spans_to_mask(
            (_get_value_span(secret, text) for secret in pattern_matches), len(text)
        )
        masked_text = _blank_spans(text, candidates)

        def is_novel(start: int, end: int) -> bool:
            # Strip other candidates and copies of this one from the context, or they could make a secret compressible.
            candidate = text[start:end]
            window = (
                masked_text[end : end + _CONTEXT_CHARS]
                + "\n"
                + masked_text[max(start - _CONTEXT_CHARS, 0) : start]
            )
            context = window.replace("\0", "").replace(candidate, "")
            if self.novelty(candidate, context) < self._min_novelty:
                return False
            # The compressor only matches substrings it has seen, so use letter bigrams to rule out unseen words.
            margin_bits = (
                max(_LONG_WORD_LENGTH - len(candidate), 0)
                if value_spans.get((start, end))
                else 0
            )
            return (
                bigram_code_bits(
                    candidate, self._letters + count_letter_ngrams(context)
                )
                >= random_entropy_bits(candidate) + margin_bits
            )

        novel_spans = [
            (start, end)
            for start, end in candidates
            if not all(is_matched[start:end]) and is_novel(start, end)
        ]
        novel_mask = _spans_to_mask(novel_spans, len(text))
        for start, end in key_blocks:
            if any(novel_mask[start:end]):
                lines = (
                    line.span(1)
                    for line in re.compile(_KEY_LINE_PATTERN).finditer(text, start, end)
                )
                novel_spans += [
                    line for line in lines if not all(is_matched[slice(*line)])
                ]
        return [Secret("novel", *span) for span in _merged(novel_spans)]


def _get_value_span(secret: Secret, text: str) -> Span:
    """Return the span of a secret to redact, which excludes the name in an assignment."""
    if secret.kind not in _PATTERNS:
        return secret.start, secret.end
    return (
        re.compile(_PATTERNS[secret.kind][0], re.ASCII)
        .match(text, secret.start, secret.end)
        .span(1)
    )


def _find_value_spans(text: str) -> Iterator[tuple[Span, bool]]:
    """Find the spans of URL passwords and values after sensitive keywords, flagging those that may just be prose."""
    prefix_re, quoted_re, unquoted_re = (
        re.compile(pattern, re.ASCII)
        for pattern in (
            _VALUE_PREFIX_PATTERN,
            _QUOTED_VALUE_PATTERN,
            _UNQUOTED_VALUE_PATTERN,
        )
    )
    password_spans = [
        url.span(1) for url in re.finditer(_URL_PASSWORD_PATTERN, text, re.ASCII)
    ]
    in_url_password = _spans_to_mask(password_spans, len(text) + 1)
    values = [(span, False) for span in password_spans]
    for prefix in prefix_re.finditer(text):
        if value := quoted_re.match(text, prefix.end()):
            # In a quoted value such as "Bearer ...", the secret is the part after the inner keyword.
            if not prefix_re.match(value[2]):
                values.append((value.span(2), False))
        elif not in_url_password[prefix.end()] and (
            value := unquoted_re.match(text, prefix.end())
        ):
            values.append(
                (
                    value.span(),
                    bool(prefix["blanks"] and re.fullmatch(_WORD_PATTERN, value[0])),
                )
            )
    return (
        ((start, end), maybe_prose)
        for (start, end), maybe_prose in values
        if end - start >= _MIN_VALUE_LENGTH
    )


def _find_token_spans(text: str, in_key_block: bytearray) -> Iterator[Span]:
    """Yield the spans of long tokens that appear in a sensitive context."""
    sensitive_re = re.compile(_SENSITIVE_CONTEXT_PATTERN, re.ASCII)
    letter_re = re.compile(r"[^\W\d_]")
    last_end = None
    in_numeric_list = False
    for token in re.finditer(_TOKEN_PATTERN, text):
        start, end = token.span()
        # List items and the parts of a signed token inherit the context of the first one.
        is_continuation = last_end is not None and not letter_re.search(
            text, last_end, start
        )
        is_sensitive = sensitive_re.search(
            text, max(start - _MAX_KEYWORD_DISTANCE, 0), start
        ) or sensitive_re.match(text, start)
        last_end = (
            end if is_continuation or is_sensitive or in_key_block[start] else None
        )
        is_number = token[0].isdigit()
        in_numeric_list = (is_continuation and in_numeric_list) or (
            is_sensitive and is_number
        )
        # A number inherits the context only within a numeric list, not just by following a key.
        if (
            is_sensitive
            or in_key_block[start]
            or (is_continuation and (in_numeric_list or not is_number))
        ):
            yield start, end


def _spans_to_mask(spans: Iterable[Span], length: int) -> bytearray:
    mask = bytearray(length)
    for start, end in spans:
        mask[start:end] = b"\1" * (end - start)
    return mask


def _merged(spans: Iterable[Span]) -> list[Span]:
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start < merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _blank_spans(text: str, spans: Iterable[Span]) -> str:
    parts, position = [], 0
    for start, end in _merged(spans):
        parts += [text[position:start], "\0" * (end - start)]
        position = end
    return "".join([*parts, text[position:]])


def _redact(text: str, secrets: Sequence[Secret]) -> str:
    parts, position = [], 0
    for start, end in sorted(_get_value_span(secret, text) for secret in secrets):
        if start >= position:
            parts += [text[position:start], PLACEHOLDER]
        position = max(position, end)
    return "".join([*parts, text[position:]])
