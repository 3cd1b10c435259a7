from fondsmith import jobs
from tests.archives import (
    archival_object,
    index_by,
    object_uri,
    read_stored_rows,
    write_archive,
)


def instance(ref: str | None, **fields) -> dict:
    return {"digital_object": {"ref": ref}, **fields}


def package_with_digital_objects(identifier: str, *uris: str | None) -> dict:
    return {
        "identifier": identifier,
        "identifiers": {"archivesspace_digital_objects": list(uris)},
    }


def test_pruning_remaps_or_drops_references_in_place_and_is_idempotent(spark, tmp_path):
    object_ids_by_uri = {
        "a1": "a",
        "a2": "a",
        "a3": "a",
        "b1": "b",
        "b2": "b",
        "loose": "c",
    }
    input_dir = write_archive(
        tmp_path / "in",
        digital_objects=[
            {"uri": uri, "digital_object_id": object_id}
            for uri, object_id in object_ids_by_uri.items()
        ],
        archival_objects=[
            archival_object(
                1, instances=[instance("a2"), None, instance("a1"), instance("a1")]
            ),
            archival_object(
                2,
                instances=[
                    instance(None),
                    instance("a3", is_representative=True),
                    instance("a2"),
                ],
            ),
            archival_object(3, instances=[instance("b2"), instance("dangling")]),
            archival_object(4, instances=None),
        ],
        packages=[
            package_with_digital_objects(
                "mixed", None, "a3", "dangling", "b1", "a3", "loose", "loose"
            ),
            package_with_digital_objects("fine", "a1"),
            {"identifier": "bare"},
        ],
    )

    rows = jobs.prune_surplus_digital_objects(
        spark, input_dir, tmp_path / "out"
    ).collect()

    assert sorted(map(tuple, rows)) == [
        ("archival_objects", object_uri(1), None, 0, 1, 3, "a1|a1"),
        ("archival_objects", object_uri(2), None, 1, 1, 2, "a1"),
        ("digital_objects", "a2", "a1", None, None, None, None),
        ("digital_objects", "a3", "a1", None, None, None, None),
        ("digital_objects", "b1", "b2", None, None, None, None),
        ("packages", "mixed", None, 2, 1, 6, "a1|dangling|b2|loose|loose"),
    ]
    retained_rows = read_stored_rows(tmp_path / "out", "digital_objects")
    assert sorted(row["uri"] for row in retained_rows) == ["a1", "b2", "loose"]
    expected_objects = index_by("uri", read_stored_rows(input_dir, "archival_objects"))
    del (
        expected_objects[object_uri(1)]["instances"][0],
        expected_objects[object_uri(2)]["instances"][2],
    )
    expected_objects[object_uri(2)]["instances"][1]["digital_object"]["ref"] = "a1"
    assert (
        index_by("uri", read_stored_rows(tmp_path / "out", "archival_objects"))
        == expected_objects
    )
    assert (
        index_by("identifier", read_stored_rows(tmp_path / "out", "packages"))["bare"][
            "identifiers"
        ]
        is None
    )
    assert (
        jobs.prune_surplus_digital_objects(
            spark, [tmp_path / "out", input_dir]
        ).collect()
        == []
    )
