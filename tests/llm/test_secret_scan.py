"""Secret spans against plain full scans of the stated expressions."""

import random
import re

from rillflow.llm import secret_scan

# All credentials here are made up for the test.
PARTS = ["password", "PassWd", "secret", "token", "api_key", "ApiKey", "'", '"', " ", " ", ":", "=",
         "abcdefgh", "x.y-z", "AKIA", "ABCDEFGH1234", "deadbeef" * 4, "0123456789abcdef", "é", "ſecret",
         "ghp_" + "a1B2" * 9, "-----BEGIN RSA PRIVATE KEY-----", "\n", "to", "ken"]


def plain(text: str) -> list[tuple[int, int, str, int]]:
    keyword = r"([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]" \
              r"|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"
    out = [(m.start(), 0, "assign", m.end()) for m in re.finditer(
        keyword + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 8]
    out += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    out += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(out)


def test_base_spans_equal_full_scans(spark):
    rng = random.Random(3)
    texts = [None, "", "a", *("".join(rng.choices(PARTS, k=rng.randint(1, 30))) for _ in range(3000))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    base = {r.kind for r in secret_scan.BASE_RULES}
    for r in secret_scan.find_secrets(docs).collect():
        assert [(s.start, s.kind, s.end) for s in r.spans if s.kind in base] == [
            (a, k, b) for a, _, k, b in plain(texts[r.doc_id] or "")], texts[r.doc_id]


def test_issuer_keys_and_redaction(spark):
    text = f"see ghp_{'a1B2' * 9} and token = \"{'0a' * 20}\" end"
    docs = spark.createDataFrame([(1, text), (2, "token of thanks"), (3, None)], "doc_id long, text string")
    spans = {r.doc_id: [s.kind for s in r.spans] for r in secret_scan.find_secrets(docs).collect()}
    assert spans == {1: ["repository", "assign", "hex"], 2: [], 3: []}
    clean = {r.doc_id: r.t for r in docs.select("doc_id", secret_scan.redacted("text").alias("t")).collect()}
    assert clean == {1: 'see [repository secret] and [assign secret]" end', 2: "token of thanks", 3: ""}


def test_required_strings():
    strings = {r.kind: secret_scan.required_strings(r.pattern) for r in secret_scan.RULES}
    assert strings["hex"] == []
    assert {"akia"} in strings["access"]
    assert any("secret" in s and "api_key'" in s for s in strings["assign"])
    assert secret_scan.required_strings("(abc|x[0-9]+yyy)d?zzz") == [{"zzz", "dzzz"}]


def test_empty_table(spark):
    assert secret_scan.find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
