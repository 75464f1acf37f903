"""Parse the first sheet of an ``.xlsx`` file into raw cells. Values are interpreted downstream in Spark."""

import io
import posixpath
import re
import struct
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from tempfile import TemporaryFile
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

TEXT = "text"
NUMBER = "number"
DATE = "date"
BOOLEAN = "boolean"
ERROR = "error"

_MAX_COLUMNS = 16_384
# Built-in date and time number formats (ECMA-376, part 1, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# Matches literal text and colour or locale codes in a custom number format.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]', re.IGNORECASE)
# Uncompressed size above which the shared string table spills to a temporary file.
_SPILL_THRESHOLD_BYTES = 1 << 20
# Struct format for the offset and length of one string in the spill file.
_SPAN_FORMAT = "QQ"

Cells = list[str | None]
SharedStringLookup = Callable[[int], str]


def iter_sheet_rows(content: bytes) -> Iterator[tuple[int, Cells, Cells]]:
    """Lazily yield the row number, cell types and cell values of each non-empty row in the first sheet.

    Both lists start at column A and use None for empty cells. Raises an exception if the file is not a valid workbook.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        workbook_part = _read_relationships(package, "")["officeDocument"]
        rels = _read_relationships(package, workbook_part)
        first_sheet = _parse_part(package, workbook_part).find("{*}sheets/{*}sheet")
        sheet_part = rels[
            next(value for name, value in first_sheet.items() if name.endswith("}id"))
        ]
        with _open_shared_strings(package, rels.get("sharedStrings")) as get_string:
            date_styles = (
                _find_date_styles(_parse_part(package, rels["styles"]))
                if "styles" in rels
                else set()
            )

            row_no = 0
            for row in _iter_elements(
                package, sheet_part, lambda tag, _: tag.endswith("}row")
            ):
                row_no = int(row.get("r", row_no + 1))
                if not 0 < row_no < 2**31:
                    raise ValueError(f"no such row: {row_no}")
                cell_types, values = _parse_row(row, get_string, date_styles)
                if values:
                    yield row_no, cell_types, values


def _parse_part(package: zipfile.ZipFile, part: str) -> Element:
    return ElementTree.fromstring(package.read(part))


def _iter_elements(
    package: zipfile.ZipFile, part: str, predicate: Callable[[str, int], bool]
) -> Iterator[Element]:
    """Incrementally parse a large XML part, yielding elements that match ``predicate(tag, depth)``.

    Each element is removed from the tree after it is yielded to limit memory use.
    """
    ancestors = [Element(part)]
    for event, element in ElementTree.iterparse(package.open(part), ("start", "end")):
        if event == "start":
            ancestors.append(element)
            continue
        ancestors.pop()
        if predicate(element.tag, len(ancestors) - 1):
            yield element
            del ancestors[-1][:]


@contextmanager
def _open_shared_strings(
    package: zipfile.ZipFile, part: str | None
) -> Iterator[SharedStringLookup]:
    """Yield a function that looks up a shared string by index.

    The shared string table covers all sheets and may not fit in memory, so large tables spill to disk.
    """
    if part is None or package.getinfo(part).file_size <= _SPILL_THRESHOLD_BYTES:
        items = [] if part is None else _parse_part(package, part)
        yield [_extract_text(item) for item in items].__getitem__
        return
    with TemporaryFile() as data_file, TemporaryFile() as index_file:
        bytes_written = 0
        for item in _iter_elements(package, part, lambda _, depth: depth == 1):
            size = data_file.write(_extract_text(item).encode())
            index_file.write(struct.pack(_SPAN_FORMAT, bytes_written, size))
            bytes_written += size
        index_offsets = range(0, index_file.tell(), struct.calcsize(_SPAN_FORMAT))

        def get_string(index: int) -> str:
            index_file.seek(index_offsets[index])
            start, length = struct.unpack(
                _SPAN_FORMAT, index_file.read(index_offsets.step)
            )
            data_file.seek(start)
            return data_file.read(length).decode()

        yield get_string


def _read_relationships(package: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the target paths of a part's relationships, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    rels = {}
    for rel in _parse_part(package, posixpath.join(folder, "_rels", f"{name}.rels")):
        target = posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip(
            "/"
        )
        rels[rel.get("Id")] = rels[posixpath.basename(rel.get("Type"))] = target
    return rels


def _extract_text(item: Element) -> str:
    """Return the text of a plain or rich-text string, excluding phonetic hints."""
    nodes = [
        node
        for child in item
        for node in (child if child.tag.endswith("}r") else [child])
    ]
    return "".join(node.text or "" for node in nodes if node.tag.endswith("}t"))


def _find_date_styles(styles: Element) -> set[str]:
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        format_code = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
        is_date_format[int(custom_format.get("numFmtId"))] = any(
            letter in "dmyhs" for letter in format_code.lower()
        )
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_styles
        if is_date_format.get(int(style.get("numFmtId", 0)))
    }


def _parse_row(
    row: Element, get_string: SharedStringLookup, date_styles: set[str]
) -> tuple[Cells, Cells]:
    namespace = row.tag.removesuffix("row")
    cells_by_column, column_no = {}, 0
    for cell in row.findall(namespace + "c"):
        column_no = (
            _parse_column_number(cell.get("r")) if cell.get("r") else column_no + 1
        )
        cell_type, value = _parse_cell(cell, namespace, get_string, date_styles)
        if value:
            cells_by_column[column_no] = cell_type, value
    cells = [
        cells_by_column.get(number, (None, None))
        for number in range(1, max(cells_by_column, default=0) + 1)
    ]
    return [cell_type for cell_type, _ in cells], [value for _, value in cells]


def _parse_column_number(address: str) -> int:
    column_no = 0
    for letter in address.rstrip("0123456789"):
        column_no = column_no * 26 + ord(letter) - ord("A") + 1
    if not 0 < column_no <= _MAX_COLUMNS:
        raise ValueError(f"no such cell: {address}")
    return column_no


def _parse_cell(
    cell: Element, namespace: str, get_string: SharedStringLookup, date_styles: set[str]
) -> tuple[str, str | None]:
    """Return a cell's type and stored value: the cached result for a formula, or the Excel serial number for a date."""
    raw_type = cell.get("t", "n")
    value = cell.findtext(namespace + "v")
    if raw_type == "inlineStr":
        return TEXT, "".join(map(_extract_text, cell.findall(namespace + "is")))
    if raw_type == "n" or not value:
        return DATE if cell.get("s", "0") in date_styles else NUMBER, value
    if raw_type == "s":
        return TEXT, get_string(int(value))
    if raw_type == "b":
        return BOOLEAN, "TRUE" if value == "1" else "FALSE"
    if raw_type == "d":
        timestamp = datetime.fromisoformat(value).replace(tzinfo=None)
        return DATE, repr((timestamp - datetime(1899, 12, 30)) / timedelta(days=1))
    return ERROR if raw_type == "e" else TEXT, value
