"""Tests for XML feed ingestion. Payloads are synthetic, many deliberately malformed."""

from xml.etree import ElementTree

import pytest

from dustline.operators.input_quality import detect_feed_field_drift, audit_responses
from dustline.schema import string_schema
from dustline.sources import feed, files
from tests.builders import (
    at,
    make_df,
    make_item,
    make_payload,
    responses,
    collect_tuples,
    collect_sorted,
)

SAMPLE_ITEM = make_item(stationName="가", pm25Value="7")


def collect_audit_rows(spark, payloads, *columns):
    audit_df = audit_responses(
        responses(spark, *((0, payload) for payload in payloads))
    )
    return collect_tuples(audit_df.orderBy("response_id"), *columns)


def test_audit_assigns_first_matching_status(spark):
    cases = {
        None: (None, None, None, "no_payload"),
        " \r\n": (None, None, None, "no_payload"),
        "plain text": (None, None, None, "malformed"),
        make_payload(SAMPLE_ITEM)[:-5]: (None, None, None, "malformed"),
        make_payload(code="22", total=9): ("22", 0, 9, "quota_exceeded"),
        make_payload(code=" 30 "): ("30", 0, 0, "unregistered_key"),
        make_payload(SAMPLE_ITEM, code="0"): ("0", 1, 1, "failed"),
        "<html><body>No</body></html>": (None, 0, None, "failed"),
        make_payload(SAMPLE_ITEM, total=2): ("00", 1, 2, "truncated"),
        make_payload(): ("00", 0, 0, "empty"),
        make_payload(SAMPLE_ITEM, "<item/>", total="2.5"): ("00", 2, None, "ok"),
    }
    actual = collect_audit_rows(
        spark, cases, "result_code", "item_count", "total_count", "status"
    )
    assert dict(zip(cases, actual)) == cases


def test_malformed_xml_detection_matches_elementtree(spark):
    def is_well_formed(text):
        try:
            return ElementTree.fromstring(text.encode()) is not None
        except ElementTree.ParseError:
            return False

    valid_xml = make_payload(SAMPLE_ITEM, make_item(stationName="a & b"))
    payloads = [valid_xml[:length] for length in range(1, len(valid_xml) + 1)]
    payloads += [
        valid_xml + suffix
        for suffix in ("\n", "<!-- c -->\n", "junk", "<a/>", "</response>", valid_xml)
    ]
    payloads += [
        "\ufeff" + valid_xml,
        " " + valid_xml,
        "<response/>",
        "<response/>x",
        "<a><a></a></a>",
    ]
    payloads += [
        valid_xml.replace("&amp;", entity)
        for entity in ("&", "&nbsp;", "&#38;", "\x01")
    ]
    payloads += [
        valid_xml.replace("가", inner)
        for inner in ("<![CDATA[</response>]]>", "<b>", "<b/>")
    ]
    nested = valid_xml.replace("가", "<response>1</response>")
    renamed = valid_xml.replace("response", "r")
    payloads += [
        nested,
        nested + "junk",
        renamed,
        renamed + "</response>",
        "<!DOCTYPE html><html/>",
    ]
    malformed_flags = [
        status == "malformed"
        for (status,) in collect_audit_rows(spark, payloads, "status")
    ]
    assert [
        text
        for text, is_malformed in zip(payloads, malformed_flags)
        if is_malformed == is_well_formed(text)
    ] == []


def test_item_fields_are_mapped_by_tag(spark):
    payload = make_payload(
        "<item>\n  <pm25Value> - </pm25Value><new>1</new>"
        "<stationName>a &amp; &lt;b</stationName></item>",
        '<item><stationName kind="x"><![CDATA["q",r]]></stationName><pm25Value/></item>',
        "<item><pm25Value>007</pm25Value></item>",
    )
    measurements_df = feed.measurement_rows(
        feed.parse_responses(responses(spark, (3, payload), (4, payload[:-1])))
    )
    assert collect_sorted(
        measurements_df, "stationname", "pm25value", "collected_at"
    ) == [
        (None, "007", at(3)),
        ('"q",r', None, at(3)),
        ("a & <b", "-", at(3)),
    ]


def test_large_response_is_fully_parsed(spark):
    payload = make_payload(
        *(make_item(stationName=f"s{i}", so2Flag="x" * 50) for i in range(20000))
    )
    assert collect_audit_rows(
        spark, [payload, payload + "x"], "item_count", "status"
    ) == [
        (20000, "ok"),
        (None, "malformed"),
    ]


def test_field_drift_detects_unknown_missing_and_blank_tags(spark):
    responses_df = responses(
        spark,
        (1, make_payload(make_item(pm25Value="-", siteCode=" "), "<item/>")),
        (2, make_payload(make_item(PM25VALUE="1", pm25Value=""))),
        (3, make_payload(make_item(ignored="1"), code="99")),
    )
    assert collect_sorted(detect_feed_field_drift(responses_df)) == [
        ("PM25VALUE", True, 1, 2, 0, at(2), at(2)),
        ("pm25Value", True, 2, 1, 1, at(1), at(2)),
        ("siteCode", False, 1, 2, 1, at(1), at(1)),
    ]


@pytest.mark.parametrize(
    "children",
    [
        "<a>1</a><a>2</a>",
        "\n <a>1</a><!-- c -->\n",
        '<a unit="m"><deeper/></a>',
        "<a>1</a>text",
    ],
)
def test_field_drift_counts_each_direct_child_once(spark, children):
    drift_df = detect_feed_field_drift(
        responses(spark, (1, make_payload(f'<item id="7">{children}</item>')))
    )
    assert collect_tuples(drift_df, "tag", "items_with", "items_without") == [
        ("a", 1, 0)
    ]


def test_drift_audit_and_ingestion_accept_same_responses(spark):
    mixed_content_xml = make_payload(
        SAMPLE_ITEM,
        "<item>x<stationName>b</stationName></item>",
        "<item>only text</item>",
    )
    trailing_text_xml = (
        make_payload(SAMPLE_ITEM).replace("</body>", "<response>1</response></body>")
        + "junk"
    )
    responses_df = responses(spark, (1, mixed_content_xml), (2, trailing_text_xml))
    audit_rows = collect_sorted(audit_responses(responses_df), "item_count", "status")
    assert audit_rows == [(None, "malformed"), (3, "ok")]
    assert feed.measurement_rows(feed.parse_responses(responses_df)).count() == 3
    drift_rows = collect_sorted(
        detect_feed_field_drift(responses_df), "tag", "items_with", "items_without"
    )
    assert drift_rows == [("pm25Value", 1, 2), ("stationName", 2, 1)]


def test_landed_responses_round_trip(spark, tmp_path):
    landing_dir = tmp_path / "with space 한글"
    responses_df = responses(
        spark,
        (2.5, make_payload(SAMPLE_ITEM) + "\r\n"),
        (1e-7, "text"),
        (3, None),
        first_id=-1,
    )
    assert feed.land_responses(responses_df, str(landing_dir)) == 2
    assert collect_sorted(
        feed.read_landed_responses(spark, landing_dir)
    ) == collect_sorted(responses_df.dropna())
    landed_path = landing_dir / "2025-03-30" / "2025-03-30_02-30-00_-1.xml"
    assert landed_path.read_bytes() == (make_payload(SAMPLE_ITEM) + "\r\n").encode()


def test_scan_recovers_complete_items_from_truncated_xml(spark, tmp_path):
    payload = make_payload(
        SAMPLE_ITEM, make_item(stationName="a & b"), SAMPLE_ITEM, code="99"
    )
    prefixes = [payload[:length] for length in range(len(payload) + 1)]
    feed.land_responses(
        responses(spark, *((0, prefix) for prefix in prefixes), first_id=0),
        str(tmp_path),
    )
    names = ["가", "a & b", "가"]
    expected = [
        (i, name)
        for i, prefix in enumerate(prefixes)
        for name in names[: prefix.count("</item>")]
    ]
    items_df = feed.scan_landed_items(spark, tmp_path)
    assert collect_sorted(items_df, "response_id", "stationname") == sorted(expected)
    assert items_df.count() == len(expected)


def test_write_texts_rejects_path_traversal(spark, tmp_path):
    rows = [{"file_path": "../escaped", "file_text": "x"}]
    with pytest.raises(Exception, match="would lie outside"):
        files.write_texts(
            make_df(spark, rows, string_schema(rows[0])), str(tmp_path / "inner")
        )
    assert not (tmp_path / "escaped").exists()


def test_task_folder_inherits_session_s3_config(spark):
    # These are dummy credentials.
    s3a_config = {
        "access.key": "general",
        "bucket.lake.access.key": "own",
        "endpoint": "store.test",
    }
    for key, value in s3a_config.items():
        spark._jsc.hadoopConfiguration().set(f"fs.s3a.{key}", value)
    folder = files.TaskFolder.at(spark, "s3a://lake/landing")
    assert (folder.uri, folder.is_object_store) == ("s3://lake/landing", True)
    assert folder.s3_options == {"access_key": "own", "endpoint_override": "store.test"}
