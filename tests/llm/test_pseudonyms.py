"""Pseudonyms keep formats, links and the text around them; all values are made up."""

import datetime as dt
import re

from rillflow.llm.pseudonyms import with_pseudonyms

SCHEMA = "doc_id long, text string, old string"


def luhn(number: str) -> bool:
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def replaced(spark, texts, **options):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)
    rows = sorted(with_pseudonyms(docs, "a key", **options).collect())
    return [r.text for r in rows], [r.n_replaced for r in rows]


def test_formats_and_links(spark):
    values = ["4532015112830366", "4532 0151 1283 0366", "+1 (017) 555-7713", "97.51.17.173", "2024-02-29",
              "31.12.1999", "12/31/1999", "été.34@mail7.example.com", "4845168114407329"]
    texts = [f"a {v}, b {v}! {values[0]} 10.0.0.1 c" for v in values]
    found, counts = replaced(spark, texts)
    assert counts == [4] * len(values)
    new = []
    for value, text in zip(values, found):
        m = re.fullmatch(r"a (.+), b (.+)! (.+) (\S+) c", text)
        assert m[1] == m[2] != value
        assert m[3] == re.fullmatch("a (.+), b .*", found[0])[1]
        new.append(m[1])
        if "@" not in value:
            assert re.sub(r"\d", "9", value) == re.sub(r"\d", "9", m[1]) or value.count(".") == 3
    assert luhn(new[0]) and luhn(new[1]) and luhn(new[8]) and new[0] == new[1].replace(" ", "")
    assert new[2].startswith("+1 (") and new[7].endswith("@mail7.example.com")
    assert all(0 <= int(x) <= 255 for x in new[3].split("."))
    for value, pattern in ((new[4], "%Y-%m-%d"), (new[5], "%d.%m.%Y")):
        assert 1900 <= dt.datetime.strptime(value, pattern).year < 2100
    back, _ = replaced(spark, found[:7], undo=True)
    assert back == texts[:7]


def test_one_to_one(spark):
    """Every date of some years in every format, read day first where that is possible."""
    days = [dt.date(1999, 1, 1) + dt.timedelta(i) for i in range(900)]
    values = sorted({d.strftime(f) for d in days for f in ("%Y-%m-%d", "%d.%m.%Y", "%d/%m/%Y", "%m/%d/%Y")})
    found, counts = replaced(spark, values)
    assert len(set(found)) == len(values) and sum(counts) > len(values) - 5
    back, _ = replaced(spark, found, undo=True)
    assert back == values


def test_one_number_in_several_notations(spark):
    found, _ = replaced(spark, ["+49 151 12345678", "+4915112345678", "+49 (151) 1234-5678", "DE89370400440532013000",
                                "DE89 3704 0044 0532 0130 00"])
    digits = [re.sub("[^0-9]", "", x) for x in found]
    assert digits[0] == digits[1] == digits[2] != "4915112345678" and digits[0].startswith("49")
    assert digits[3] == digits[4] != "89370400440532013000"


def test_accounts_and_national_numbers(spark):
    values = ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "FR1420041010050500013M02606", "(212) 555-0143",
              "212-555-0143", "212.555.0143", "123-45-6789", "899-99-9999", "001-01-0001"]
    found, counts = replaced(spark, [f"see {v}, and" for v in values])
    assert counts == [1] * len(values)
    new = [x[4:-5] for x in found]
    assert [re.sub(r"\d", "9", x) for x in new] == [re.sub(r"\d", "9", x) for x in values]
    for account in (x.replace(" ", "") for x in new[:3]):
        assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1
    assert len({re.sub("[^0-9]", "", x) for x in new[3:6]}) == 1
    assert all(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", x) for x in new[6:])
    back, _ = replaced(spark, found, undo=True)
    assert back == [f"see {v}, and" for v in values]
    unassigned = ["000-12-3456", "666-12-3456", "900-12-3456", "123-00-4567", "DE88370400440532013000", "1-212-555-01"]
    assert replaced(spark, unassigned)[0] == unassigned


def test_other_text_stays(spark):
    texts = [None, "", "no data", "1.2.3", "999.1.1.1", "4532015112830367", "2023-02-30", "1234567", "v1.2.3.4.5",
             "a@b", "12345678901234567890123", "1850-01-01", "text 7 " * 20_000]
    found, counts = replaced(spark, texts)
    assert found == texts and set(counts) == {0}
    assert with_pseudonyms(spark.createDataFrame([], SCHEMA), "a key").count() == 0


def test_neighbours(spark):
    text = "x 4532015112830366 97.51.17.173 +1 (017) 555-7713 4845168114407329 9.8.7.6"
    found, counts = replaced(spark, [text])
    assert counts == [5]
    assert not set(re.findall(r"[\d.]{7,}|555-\d+", text)) & set(re.findall(r"[\d.]{7,}|555-\d+", found[0]))
