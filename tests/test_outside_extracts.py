"""Tests for extracts with custom headers and no row IDs. Products and OCR variants are synthetic."""

import pytest
from shelfmark.jobs.dataset import build_dataset
from shelfmark.sources import schemas
from shelfmark.sources.datasets import DatasetFolders
from shelfmark.sources.outside_extracts import ExtractFormat, MissingHeaderError
from tests.support import collect_sorted, settings

VARIANT_HEADERS = {
    "Id": "ocr_value_id",
    "Read": "ocr_value",
    "MeantId": "ocr_value_id_correct",
    "Meant": "ocr_value_correct",
}
VERIFIED_CSV = (
    "Code,Text,verified_ocr_value_id,mapping_group_id,category_info_source,ocr_value_id,"
    "SUM_RECEIPTS\n0102,PAN,9,1,Manual,,3\n0103,SAL,8,1,Manual,,4\n"
)


def read_variants(spark, input_dir, multiline=True):
    extract_format = ExtractFormat(VARIANT_HEADERS, multiline)
    return extract_format.read(spark, str(input_dir), schemas.VARIANT_EXTRACT)


def test_assigns_row_ids_by_file_name_and_position(spark, tmp_path):
    files = {
        "a b.csv": '\ufeffMeant,Note,MeantId,Read,Id\r\nPAN,x,9,"P,""N",2\r\n',
        "a!.csv": "Id,Read,MeantId,Meant\n,,9,NA\n,,9,NA\n",
        "B.csv": 'Id,Read,MeantId,Meant\n9007199254740993,"two\nlines",9, PAN \n',
        "c.csv": "Id,Read,MeantId,Meant\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())
    assert collect_sorted(read_variants(spark, tmp_path)) == [
        (1, 2**53 + 1, "two\nlines", 9, " PAN "),
        (2, 2, 'P,"N', 9, "PAN"),
        (3, None, None, 9, "NA"),
        (4, None, None, 9, "NA"),
    ]


def test_rejects_file_missing_required_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Id,Read,MeantId,Meant\n1,P4N,9,PAN\n")
    (tmp_path / "b.csv").write_text("Id,Read,Meant\n1,P4N,PAN\n")
    with pytest.raises(
        MissingHeaderError, match="b.csv has no heading for ocr_value_id_correct"
    ):
        read_variants(spark, tmp_path)


def test_dataset_deduplication_keeps_first_variant_in_file_order(spark, tmp_path):
    (tmp_path / "verified_ocrs.csv").write_text(VERIFIED_CSV)
    variants_csv = "Id,Read,MeantId,Meant\n1,5AL,8,SAL\n1,P4N,9,PAN\n"
    (tmp_path / "fuzzy_mappings.csv").write_text(variants_csv)
    folders = DatasetFolders(f"{tmp_path}/train", f"{tmp_path}/validation")
    build_dataset(
        spark,
        str(tmp_path),
        folders,
        check_misreadings=False,
        verified_format=ExtractFormat(
            {"Code": "category_code", "Text": "ocr_value_verified"}
        ),
        variant_format=ExtractFormat(VARIANT_HEADERS),
    )
    rows = collect_sorted(folders.read_splits(spark), "ocr", "category")
    assert rows == [("5AL", "0103"), ("PAN", "0102"), ("SAL", "0103")]
