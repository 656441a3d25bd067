"""Secrets: patterns as stated, and keys known by their structure. All credentials here are made up for the tests."""

import base64
import json

from ledgerlens.llm.secret_scan import document_secrets, find_secrets, redact, scan

DER = b"\x30\x2c" + b"\x02\x01\x00" + b"\x02\x10" + bytes(range(1, 17)) + b"\x04\x13" + bytes(range(40, 59))
DER = b"\x30" + bytes([len(DER) - 2]) + DER[2:]
SSH = b"\0\0\0\x0bssh-ed25519" + b"\0\0\0\x20" + bytes(range(32))
TOKEN = ".".join(base64.urlsafe_b64encode(x).decode().rstrip("=") for x in (
    json.dumps({"alg": "HS256", "typ": "JWT"}).encode(), b'{"sub":"nobody"}', b"0123456789"))


def kinds(text):
    return [kind for kind, _, _ in find_secrets(text)]


def test_patterns():
    assert find_secrets('é API_KEY = "abcdefghijkl"') == [("assign", 2, 25)]
    assert find_secrets("secret: token: abcdefghijklmnop") == []  # the short value took the second name
    assert kinds("AKIA" + "A" * 14) == ["access"] and kinds("AKIA" + "A" * 13) == []
    assert kinds("x" + "0f" * 8 + "G") == ["hex"] and kinds("0f" * 7) == []
    assert kinds("ſecret=abcdefghijklmn") == []
    assert [find_secrets(x) for x in (None, "", "plain words")] == [[], [], []]


def test_structure_confirms():
    for data, kind in ((DER, "der_key"), (SSH, "ssh_key")):
        for run in (base64.b64encode(data).decode(), data.hex()):
            assert kind in kinds(f"see {run} there"), kind
        assert kind not in kinds(base64.b64encode(data[:-1] + b"\0\0").decode())
    body = base64.b64encode(DER).decode()
    assert "der_key" in kinds(f"-----BEGIN PRIVATE KEY-----\n{body[:30]}\n{body[30:]}\n-----END PRIVATE KEY-----")
    assert kinds(TOKEN) == ["signed_token"]
    assert kinds("eyJub3BlIjoxfQ.e30.x") == []


def test_tables(spark, tmp_path):
    rows = [(1, f"a {TOKEN} b password=hunter2hunter2"), (2, None), (3, ""), (4, "clean " * 5000), (4, "clean " * 5000)]
    table = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, secrets string")
    assert [len(r["secrets"]) for r in scan(table).collect()] == [2, 0, 0, 0, 0]
    assert [r["text"] for r in redact(table).collect()] == ["a [secret] b [secret]", *(t for _, t in rows[1:])]
    assert scan(table.limit(0)).count() == 0
    table.write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r for r in document_secrets(spark, str(tmp_path)).collect()}
    start = rows[0][1].index("password")
    assert got[1]["spans"] == f"signed_token:2:{2 + len(TOKEN)},assign:{start}:{start + 23}"
    assert (got[1]["n_assign"], got[1]["n_access"], got[1]["n_hex"]) == (1, 0, 0) and got[2]["spans"] == ""
