"""Tests for secret scanning. All keys, tokens and passwords are synthetic and grant no access."""

from __future__ import annotations

import base64
import hashlib
import random
import string
import textwrap
import uuid

from shelfcast.llm import queries
from shelfcast.llm.secret_scan import (
    SecretScanner,
    find_common_identifiers,
    scan_secrets,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns

SAMPLE_CODE = '''def connect(settings, retry_policy):
    """Open a session with the storage service."""
    client = StorageClient(settings.endpoint, retry_policy=retry_policy)
    %s
    return client.open_session()
'''


def random_key(seed: int, length: int = 32) -> str:
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def find_secrets(text: str, identifiers=()) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end in SecretScanner(identifiers).scan(text)
    ]


def test_patterns_report_code_point_offsets_and_ignore_short_matches(spark):
    digest = "0123456789abcdef" * 2
    access_key = "AKIA" + "A" * 16
    cases = {
        f"😀 é PassWord' : 'hunter22' and {access_key}.": (
            [("assign", 4, 25), ("access", 31, 51)],
            2,
        ),
        f"token={digest}": ([("assign", 0, 38), ("hex", 6, 38)], 1),
        f"{digest[:23]} {access_key[:19]} secret=short to\N{KELVIN SIGN}en=abcdefgh": (
            [],
            0,
        ),
        "token=token=abcdef": ([("assign", 0, 18)], 1),
        "a" * 5000: ([("hex", 0, 5000)], 1),
    }
    rows = [
        *enumerate([*cases, *EDGE_CASE_TEXTS]),
        (None, f"token={digest}"),
        (1, f"token={digest}"),
    ]
    results = scan_secrets(
        with_conflicting_columns(make_documents(spark, rows), "secrets"),
        keep=["doc_id", "text"],
    ).collect()
    assert_same_rows(
        [
            (
                row.doc_id,
                list(map(tuple, row.secrets)),
                row.redacted_text.count("[SECRET]"),
            )
            for row in results
        ],
        [(doc_id, *cases.get(text, ([], 0))) for doc_id, text in rows],
    )
    assert all(row.secrets or row.redacted_text == (row.text or "") for row in results)
    assert "😀 é PassWord' : '[SECRET]' and [SECRET]." in {
        row.redacted_text for row in results
    }


def test_incompressible_strings_are_reported_only_in_sensitive_context():
    for seed in range(100):
        key = random_key(seed, 20 + seed)
        assert find_secrets(
            SAMPLE_CODE % f'client.headers["Authorization"] = "Bearer {key}"'
        ) == [("novel", key)]
        assert find_secrets(f"postgres://admin:{key}@db.example.com") == [
            ("novel", key)
        ]
        assert find_secrets(f"The parcel with the number {key} left the depot.") == []


def test_ignores_identifiers_and_placeholders_in_sensitive_context():
    non_secrets = [
        "getAccessTokenFromEnvironment",
        "YOUR_API_KEY_HERE_1",
        "xxxxxxxxxxxxXXXX",
        "StorageClientSettings2",
    ]
    assert [
        find_secrets(SAMPLE_CODE % f"client.use_credentials({name})")
        for name in non_secrets
    ] == [[]] * 4


def test_detects_repeated_secrets_and_pem_blocks():
    key = random_key(1)
    lines = [random_key(seed, 64) for seed in range(2, 6)]
    assert find_secrets(f"bearer {key}\nbearer {key}") == [("novel", key)] * 2
    assert find_secrets("\n".join(["-----BEGIN TEST KEY-----", *lines])) == [
        ("novel", line) for line in lines
    ]


def test_ignores_common_corpus_identifiers(spark):
    name = "quxZybolFrompWidj"
    identifiers = find_common_identifiers(
        make_documents(
            spark, [(1, f"call {name}()"), (2, f"{name} or other_name"), (3, None)]
        )
    )
    assert identifiers == [name, "other_name"]
    assert find_secrets(f"key: {name}") and not find_secrets(
        f"key: {name}", identifiers
    )


def test_detects_entire_pem_block_with_header_and_compressible_line():
    for seed in range(50):
        # Synthetic test data: random bytes, not a real key.
        lines = textwrap.wrap(
            base64.b64encode(
                random.Random(seed).randbytes(24 * 48 + 1 + seed % 48)
            ).decode(),
            64,
        )
        lines[3] = "A" * 60 + "Bw+9"
        block = [
            "-----BEGIN TEST KEY-----",
            "Comment: " + "made up " * 9,
            "",
            *lines,
            "-----END TEST KEY-----",
        ]
        trailing_text = f"Some days later, and with no further notice, the parcel {random_key(seed)} left."
        assert find_secrets("\n".join([*block, trailing_text])) == [
            ("novel", line) for line in lines
        ]


def test_detects_consecutive_keys_with_same_alphabet():
    for seed in range(20):
        # Synthetic, like all keys in this module.
        rng, seeds = random.Random(seed), range(10 * seed, 10 * seed + 10)
        keys_by_template = {
            "Bearer %s": [str(uuid.UUID(bytes=rng.randbytes(16))) for _ in seeds],
            "Authorization: Bearer %s": [
                rng.randbytes(16).hex().upper() for _ in seeds
            ],
            "%s": [f"ghp_{random_key(key_seed, 36)}" for key_seed in seeds],
            '    "%s",': [random_key(key_seed) for key_seed in seeds],
        }
        for template, keys in keys_by_template.items():
            assert find_secrets(
                "\n".join(["keys = [", *(template % key for key in keys)])
            ) == [("novel", key) for key in keys]


def test_fully_redacts_short_and_special_character_passwords(spark):
    # Synthetic passwords.
    passwords = ["x7Qp2vKz", "q!7Z@k#2v$Xj", "Zk3vQx9!w^J2&p*7Lq#%", "9$wK&z;2,Qj(x^"]
    templates = [
        "postgres://admin:%s@host/db",
        "redis://:%s@host",
        "https://token:%s@host",
        "pwd=%s",
        "password=%s next",
    ]
    templates += [
        '{"db_password": "%s", "port": 1}',
        "Pwd=%s;Database=shop",
        "The password is %s.",
        "<pwd>%s</pwd>",
    ]
    rows = [
        (i, template % password)
        for i, template in enumerate(templates)
        for password in passwords
    ]
    redacted_df = scan_secrets(make_documents(spark, rows)).select(
        "doc_id", "redacted_text"
    )
    assert_same_rows(redacted_df, [(i, templates[i] % "[SECRET]") for i, _ in rows])


def test_detects_single_case_keys_but_ignores_natural_language():
    for seed in range(50):
        # Synthetic key.
        key = "".join(random.Random(seed).choices(string.ascii_lowercase, k=24))
        for token in (key, key.upper()):
            assert find_secrets(
                SAMPLE_CODE % f'client.headers["Authorization"] = "Bearer {token}"'
            ) == [("novel", token)]
    non_secrets = [
        "The key responsibilities include internationalization.",
        "Our secret neighbourhood bakery.",
    ]
    non_secrets += [
        "session_start: 2024-01-15",
        "key = settings.endpoint",
        "Author: Krzysztof",
        "key: 这是一个很长的中文句子",
    ]
    assert [find_secrets(text) for text in non_secrets] == [[]] * len(non_secrets)


def test_scan_does_not_hang_on_unclosed_quote_with_many_escapes():
    assert find_secrets('key="' + r"\n" * 5000) == []


def test_report_hashes_assignment_span_starting_at_key_name(spark, tmp_path):
    # Synthetic key.
    make_documents(spark, [(1, f"é Api_Key = '{'ab12' * 6}'")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spans = "assign:2:37,hex:13:37"
    expected = [(1, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)]
    assert_same_rows(queries.secret_scan(spark, str(tmp_path)), expected)


def test_numeric_token_continues_secret_list_only_if_list_is_numeric():
    # Synthetic keys.
    key = random_key(1, 60)
    numbers = [
        "".join(random.Random(seed).choices(string.digits, k=22)) for seed in range(5)
    ]
    assert find_secrets(f'Bearer {key} ### {numbers[0]}, "{key[::-1]}"') == [
        ("novel", key),
        ("novel", key[::-1]),
    ]
    assert find_secrets("keys = [\n" + ",\n".join(numbers)) == [
        ("novel", number) for number in numbers
    ]
