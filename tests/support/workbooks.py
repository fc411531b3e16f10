"""Build small .xlsx files."""

import io
import zipfile
from xml.sax.saxutils import escape

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


class RawCell(str):
    """Raw XML for a cell's attributes and content."""


def build_workbook(rows: list[list], cut_sheet: int = 0) -> bytes:
    """Build a workbook with ``rows`` in its first sheet, which is stored as ``sheet2.xml``.

    ``cut_sheet`` is the number of characters to truncate from the end of that sheet's XML.
    """
    shared_strings: list[str] = []

    def render_cell(row: int, column: int, value: object) -> str:
        address = f"{'A' * (column // 26)}{chr(ord('A') + column % 26)}{row}"
        if isinstance(value, RawCell):
            return f'<c r="{address}" {value}</c>'
        if isinstance(value, str):
            shared_strings.append(escape(value).replace("\r", "_x000D_"))
            return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_relationships(*targets: tuple[str, str]) -> str:
        indexed_targets = enumerate(targets)
        elements = (
            f'<Relationship Id="r{i}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in indexed_targets
        )
        return f"<Relationships>{''.join(elements)}</Relationships>"

    rows_xml = "".join(
        f'<row r="{row_number}">{"".join(render_cell(row_number, i, value) for i, value in enumerate(row))}</row>'
        for row_number, row in enumerate(rows, 1)
        if row
    )
    sheet_xml = f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
    sheet_entries = '<sheet name="Tickets" r:id="r1"/><sheet name="Notes" r:id="r0"/>'
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheet_entries}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "sheet1.xml"),
            ("worksheet", "/xl/sheet2.xml"),
            ("sharedStrings", "strings.xml"),
        ),
        "xl/sheet1.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData/></worksheet>',
        "xl/sheet2.xml": sheet_xml[: len(sheet_xml) - cut_sheet],
        "xl/strings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{"".join(f"<si><t>{text}</t></si>" for text in shared_strings)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()
