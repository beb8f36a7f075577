"""Validation, inventory and parsing of export documents, on texts made up for the tests."""

from dimflow.sources import exports as x

FOLDER = '<FOLDER NAME="F"><MAPPING NAME=" M "/><!-- <MAPPING NAME="old"/> --></FOLDER>'
REPOSITORY = f'<REPOSITORY NAME="R">{FOLDER}</REPOSITORY>'
WHOLE = f"<POWERMART>{REPOSITORY}</POWERMART>"

TEXTS = {
    "plain": (WHOLE, None),
    "repository as root": (REPOSITORY, None),
    "comments around the document type": (f'<?xml version="1.0"?><!-- a --><!DOCTYPE POWERMART SYSTEM "p.dtd"><!-- b -->{WHOLE}', None),
    "long comment": (f"<!--{'x ' * 50_000}-->{WHOLE}", None),
    "text after the root": (WHOLE + " more", "MALFORMED"),
    "cut off": (WHOLE[:-20], "MALFORMED"),
    "other root": ("<OTHER/>", "BAD_ROOT"),
    "line breaks alone": ("\n\t\n", "NULL_TEXT"),
    "null": (None, "NULL_TEXT"),
}


def _docs(spark):
    return x.check_documents(spark.createDataFrame([(k, t) for k, (t, _) in TEXTS.items()], "name string, xml_text string"))


def test_reasons(spark):
    assert {r.name: r.reason for r in _docs(spark).collect()} == {k: reason for k, (_, reason) in TEXTS.items()}


def test_readable_documents_hold_their_mapping_as_written(spark):
    readable = _docs(spark).where("reason IS NULL")
    names = {r.name: r.mapping_key for r in x.mappings(x.folders(x.parse_repositories(readable))).collect()}
    assert names == {k: "R.F. M " for k, (_, reason) in TEXTS.items() if reason is None}


def test_elements_in_comments_are_not_counted(spark):
    assert {r.outline.elements["MAPPING"] for r in _docs(spark).where("reason IS NULL").collect()} == {1}
