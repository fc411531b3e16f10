"""Parse cell values from the first sheet of an .xlsx file. Styles and formulas are ignored."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Exceptions raised when decoding a truncated, encrypted or non-XLSX file.
DECODING_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
# OOXML escapes for control characters, and for a literal underscore that would otherwise start an escape.
ESCAPED_CHARACTER_PATTERN = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")


class NumericCell(str):
    """The raw string value of a numeric cell."""


def iter_first_sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield each row's number and its cells keyed by column number, both 1-based. Skip empty and error cells."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        if corrupt_part := archive.testzip():
            raise zipfile.BadZipFile(f"damaged part {corrupt_part}")
        workbook_part = _read_relationships(archive, "")["officeDocument"]
        rels = _read_relationships(archive, workbook_part)
        first_sheet = ElementTree.fromstring(archive.read(workbook_part)).findall(
            "{*}sheets/{*}sheet"
        )[0]
        sheet_part = rels[
            {key.rpartition("}")[2]: value for key, value in first_sheet.items()}["id"]
        ]
        shared_strings = []
        if "sharedStrings" in rels:
            shared_strings = [
                _extract_text(item)
                for item in _iter_elements(archive, rels["sharedStrings"], "si")
            ]
        row_number = 0
        for row in _iter_elements(archive, sheet_part, "row"):
            row_number = int(row.get("r", row_number + 1))
            yield row_number, _cells(row, shared_strings)


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the paths of the parts that ``part`` references, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    rels = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        rels[rel.attrib["Id"]] = rels[posixpath.basename(rel.attrib["Type"])] = target
    return rels


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag_name: str
) -> Iterator[Element]:
    tag_suffix = "}" + tag_name
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(tag_suffix):
                yield element
                element.clear()


def _extract_text(item: Element) -> str:
    runs = (child for child in item if not child.tag.endswith("}rPh"))
    text = "".join(
        node.text or ""
        for run in runs
        for node in run.iter()
        if node.tag.endswith("}t")
    )
    return ESCAPED_CHARACTER_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


def _cells(row: Element, shared_strings: list[str]) -> dict[int, str]:
    namespace = row.tag.removesuffix("row")
    cells, column = {}, 0
    for cell in row.findall(f"{namespace}c"):
        column = _parse_column_number(cell.get("r", "")) or column + 1
        cell_type = cell.get("t", "n")
        value = cell.findtext(f"{namespace}v")
        if cell_type == "inlineStr":
            value = "".join(map(_extract_text, cell.findall(f"{namespace}is")))
        elif value and cell_type == "s":
            value = shared_strings[int(value)]
        elif value and cell_type == "n":
            value = NumericCell(value)
        if value and cell_type != "e":
            cells[column] = value
    return cells


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
