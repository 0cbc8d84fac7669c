import pytest

from vaultloom.sources.filesystem import Folder


def test_rename_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    for name in ("first", "second"):
        folder.replace_file(name, name.encode())
    folder.rename("first", "third")
    with pytest.raises(OSError):
        folder.rename("third", "second")
    assert {name: folder.read_text(name) for name in folder.names()} == {
        "second": "second",
        "third": "first",
    }
