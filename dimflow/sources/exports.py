"""Export documents (one XML text per row) parsed with an explicit schema.

Parsing runs in the JVM with ``from_xml``; every repeated element is an
array in the schema, so an element that occurs once and one that occurs
many times read alike, and attributes such as PRECISION are read as text
and cast, never inferred. Documents are validated first: a null or blank
text, a text that does not parse (for instance cut off mid-element) and a
root other than POWERMART or REPOSITORY are set aside with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _arr(fields: str) -> str:
    return f"array<struct<{fields}>>"


_NV = "_NAME:string,_VALUE:string"
_PORT = (
    "_NAME:string,_PORTTYPE:string,_TYPE:string,_DATATYPE:string,_PRECISION:string,_SCALE:string,"
    "_DEFAULTVALUE:string,_EXPRESSION:string,_GROUP:string,_REF_FIELD:string"
)
_TRANSFORMATION = (
    "_NAME:string,_TYPE:string,_REUSABLE:string,_BUSINESSNAME:string,"
    f"TRANSFORMFIELD:{_arr(_PORT)},"
    f"GROUP:{_arr('_NAME:string,_TYPE:string,_EXPRESSION:string,_ORDER:string')},"
    f"TABLEATTRIBUTE:{_arr(_NV)}"
)
_FIELD = "_NAME:string,_DATATYPE:string,_PRECISION:string,_SCALE:string,_NULLABLE:string,_KEYTYPE:string"
_SESS_INST = "_SINSTANCENAME:string,_INSTANCE_NAME:string,_TRANSFORMATIONNAME:string,_TRANSFORMATIONTYPE:string"
_SESSION = (
    "_NAME:string,_MAPPINGNAME:string,_REUSABLE:string,"
    f"ATTRIBUTE:{_arr(_NV)},"
    f"SESSTRANSFORMATIONINST:{_arr(_SESS_INST)},"
    f"SESSTRANSFORMATION:{_arr(_SESS_INST)},"
    "SESSIONEXTENSION:" + _arr(
        "_SINSTANCENAME:string,_TRANSFORMATIONTYPE:string,"
        f"ATTRIBUTE:{_arr(_NV)},CONNECTIONREFERENCE:{_arr('_CNXREFNAME:string,_VARIABLE:string')}"
    )
)
_MAPPING = (
    "_NAME:string,"
    f"TRANSFORMATION:{_arr(_TRANSFORMATION)},"
    f"INSTANCE:{_arr('_NAME:string,_TYPE:string,_TRANSFORMATION_NAME:string,_TRANSFORMATION_TYPE:string')},"
    "CONNECTOR:" + _arr(
        "_FROMINSTANCE:string,_FROMFIELD:string,_FROMINSTANCETYPE:string,"
        "_TOINSTANCE:string,_TOFIELD:string,_TOINSTANCETYPE:string"
    ) + ","
    f"MAPPINGVARIABLE:{_arr('_NAME:string,_DATATYPE:string,_DEFAULTVALUE:string')}"
)
_FOLDER = (
    "_NAME:string,_OWNER:string,"
    f"SOURCE:{_arr('_NAME:string,_DATABASETYPE:string,_DBDNAME:string,SOURCEFIELD:' + _arr(_FIELD))},"
    f"TARGET:{_arr('_NAME:string,_DATABASETYPE:string,_DBDNAME:string,TARGETFIELD:' + _arr(_FIELD))},"
    f"MAPPING:{_arr(_MAPPING)},"
    f"TRANSFORMATION:{_arr(_TRANSFORMATION)},"
    f"SESSION:{_arr(_SESSION)},"
    "WORKFLOW:" + _arr(
        f"_NAME:string,SESSION:{_arr(_SESSION)},"
        f"WORKFLOWLINK:{_arr('_FROMTASK:string,_TOTASK:string,_CONDITION:string')}"
    )
)
# Schema of one REPOSITORY element, and of a POWERMART root holding repositories.
REPOSITORY_SCHEMA = f"_NAME string, _VERSION string, _DATABASETYPE string, FOLDER {_arr(_FOLDER)}"
POWERMART_SCHEMA = "REPOSITORY " + _arr(f"_NAME:string,_VERSION:string,_DATABASETYPE:string,FOLDER:{_arr(_FOLDER)}")

_XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record", "ignoreSurroundingSpaces": "false"}


def outline(xml: Column, count: bool = True) -> Column:
    """Root element and, unless not wanted, number of elements by name; null for a text that is no well-formed XML.

    Spark's own XML functions tell neither the root's name nor text after the
    root, so a parser reads each text once. The result is marked as not
    deterministic to keep Spark from parsing again where it is used twice.
    """

    def read(text):
        from xml.parsers import expat

        elements: dict[str, int] = {}  # in the order of appearance, the root first

        def start(name, _):
            elements[name] = elements.get(name, 0) + 1
            if not count:  # the parser goes on without calling back
                parser.StartElementHandler = None

        parser = expat.ParserCreate()
        parser.StartElementHandler = start
        try:
            parser.Parse(text or "", True)
        except expat.ExpatError:
            return None
        return next(iter(elements)), elements

    return F.udf(read, "root string, elements map<string,int>").asNondeterministic()(xml)


def check_documents(docs: DataFrame, count: bool = True) -> DataFrame:
    """Add ``outline`` and ``reason``: NULL_TEXT, MALFORMED, BAD_ROOT, or null for a readable document."""
    xml = F.col("xml_text")
    reason = (
        F.when(xml.isNull() | ~xml.rlike(r"\S"), F.lit("NULL_TEXT"))
        .when(F.col("outline").isNull(), F.lit("MALFORMED"))
        .when(~F.col("outline.root").isin("POWERMART", "REPOSITORY"), F.lit("BAD_ROOT"))
    )
    return docs.withColumn("outline", outline(xml, count)).withColumn("reason", reason)


def parse_repositories(docs: DataFrame) -> DataFrame:
    """One row per REPOSITORY of each checked, readable document: doc columns plus ``repo``."""
    xml = F.col("xml_text")
    repos = F.when(F.col("outline.root") == "POWERMART", F.from_xml(xml, POWERMART_SCHEMA, _XML_OPTIONS)["REPOSITORY"]).otherwise(
        F.array(F.from_xml(xml, REPOSITORY_SCHEMA, _XML_OPTIONS))
    )
    keep = [c for c in docs.columns if c not in ("xml_text", "outline", "reason")]
    return docs.select(*keep, F.explode(repos).alias("repo"))


def folders(repos: DataFrame) -> DataFrame:
    keep = [c for c in repos.columns if c != "repo"]
    return repos.select(*keep, F.col("repo._NAME").alias("repo_nm"), F.explode("repo.FOLDER").alias("folder"))


def mappings(fold: DataFrame) -> DataFrame:
    keep = [c for c in fold.columns if c != "folder"]
    return fold.select(
        *keep, F.col("folder._NAME").alias("folder_nm"), F.explode("folder.MAPPING").alias("mapping")
    ).withColumn("mapping_key", F.concat_ws(".", "repo_nm", "folder_nm", "mapping._NAME"))


def sessions(fold: DataFrame) -> DataFrame:
    """Every SESSION with its key: R.F.W.S inside a workflow, R.F.S at folder level."""
    keep = [c for c in fold.columns if c != "folder"]
    in_wf = fold.select(*keep, F.col("folder._NAME").alias("folder_nm"), F.explode("folder.WORKFLOW").alias("wf")).select(
        *keep, "folder_nm", F.col("wf._NAME").alias("workflow_nm"), F.explode("wf.SESSION").alias("session")
    )
    at_folder = fold.select(
        *keep, F.col("folder._NAME").alias("folder_nm"), F.lit(None).cast("string").alias("workflow_nm"),
        F.explode("folder.SESSION").alias("session"),
    )
    both = in_wf.unionByName(at_folder)
    return both.withColumn(
        "session_key", F.concat_ws(".", "repo_nm", "folder_nm", "workflow_nm", "session._NAME")
    )


def to_int(c: Column) -> Column:
    return F.trim(c).try_cast("int")
