"""Tests for synthetic DICOM instance and exam generation."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from medweave.functions.dicom import ATTRIBUTE_COLUMNS, MODALITIES
from medweave.operators import synthetic
from medweave.operators.archive import SHARED_ATTRIBUTES, STUDY
from medweave.operators.synthetic import Recipe
from medweave.plans import imaging
from tests.support import collect_sorted_rows, settings, table

UID_PATTERN = r"2\.999(\.(0|[1-9][0-9]*))+"
UID_COLUMNS = ("sop_instance_uid", "series_instance_uid", "study_instance_uid")


@pytest.fixture
def pool(spark):
    images = [
        {
            "file_path": "images/b",
            "pixel_mode": "RGBA",
            "height": 1,
            "width": 2,
            "pixels": b"123x456x",
        },
        {
            "file_path": "images/a",
            "pixel_mode": "P",
            "height": 1,
            "width": 1,
            "pixels": b"1",
        },
    ]
    return table(spark, "source_images", images)


def assert_all_match(pattern, values):
    assert all(re.fullmatch(pattern, value) for value in values)


def test_instances_have_round_robin_and_random_attributes(spark, odd_dir, odd_rows):
    paths = sorted(image["file_path"] for image in odd_rows["source_images"])
    instances = (
        imaging.generate_instances(spark, odd_dir)
        .sort("instance_no")
        .toArrow()
        .to_pydict()
    )
    numbers = list(range(10 * len(paths)))
    assert instances["instance_no"] == numbers
    cycles = {
        "image_path": paths,
        "patient_sex": "FM",
        "laterality": ["", "L", "R"],
        "modality": MODALITIES,
    }
    for name, values in cycles.items():
        assert instances[name] == [values[number % len(values)] for number in numbers]
    assert set(instances["institution_name"]) == {"TEST NETWORK Clinic 1"}
    assert_all_match("[a-z]{10}", instances["patient_id"])
    assert_all_match("[0-9a-f]{32}", instances["accession_number"])
    assert (
        len(set(instances["patient_id"]))
        == len(set(instances["accession_number"]))
        == len(numbers)
    )
    assert (
        "19900101" <= min(instances["study_date"]) < "1992"
        and "2020" < max(instances["study_date"]) <= "20220101"
    )
    birth_dates = instances["patient_birth_date"]
    assert (
        "19250101" <= min(birth_dates) < "1930"
        and "2000" < max(birth_dates) <= "20050101"
    )
    assert instances["content_date"] == instances["study_date"]
    uids = [uid for name in UID_COLUMNS for uid in instances[name]]
    assert_all_match(UID_PATTERN, uids)
    assert len(set(uids)) == len(uids)


def test_overrides_apply_and_propagate_to_derived_attributes(spark):
    overrides = {
        "PatientID": "p",
        "AccessionNumber": F.col("instance_no") + 5,
        "StudyDate": None,
        "KVP": "120",
    }
    (instance,) = synthetic.generate_instances(
        spark, 1, SOPInstanceUID="1.2", **overrides
    ).collect()
    assert (instance.patient_id, instance.accession_number, instance.content_date) == (
        "p",
        "5",
        None,
    )
    assert (instance.extra, instance.file_meta.media_storage_sop_instance_uid) == (
        {"KVP": "120"},
        "1.2",
    )
    assert (instance.institution_name, instance.pixel_data) == (
        "FAKE INSTITUTION Clinic 1",
        None,
    )
    assert (instance.study_id, instance.series_number, instance.instance_number) == (
        "1",
        "2",
        "3",
    )


def test_instances_depend_on_seed_but_not_on_partitioning(spark, pool):
    def generate_rows(seed):
        instances_df = synthetic.generate_instances(spark, 40, pool, Recipe(seed))
        return collect_sorted_rows(
            instances_df, "instance_no", "pixel_data", *ATTRIBUTE_COLUMNS.values()
        )

    baseline = generate_rows(1)
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": 3, "spark.sql.leafNodeDefaultParallelism": 3},
    ):
        assert generate_rows(1) == baseline != generate_rows(2)
    assert [row[1] for row in baseline[:3]] == [None, b"123456", None]


def test_exams_apply_overrides_and_list_remainder_in_other_attrs(
    spark, odd_dir, odd_rows
):
    exams = {
        row.exam_id: row for row in imaging.generate_exams(spark, odd_dir).collect()
    }
    assert len({exam.study_instance_uid for exam in exams.values()}) == len(
        odd_rows["exam_requests"]
    )
    for request in odd_rows["exam_requests"]:
        exam, attrs = exams[request["exam_id"]], dict(request["image_attrs"] or {})
        assert exam.num_images == (
            4 if request["num_images"] is None else request["num_images"]
        )
        assert exam.modality == attrs.pop(
            "Modality", ["MG", "XR", "CT"][exam.exam_id % 3]
        )
        assert exam.manufacturer == ["HOLOGIC, INC.", "GE", "SIEMENS"][exam.exam_id % 3]
        assert (
            exam.patient_id == attrs.pop("PatientID")
            if "PatientID" in attrs
            else len(exam.patient_id) == 32
        )
        assert (
            exam.study_date == attrs.pop("StudyDate")
            if "StudyDate" in attrs
            else "2010" < exam.study_date < "20220102"
        )
        assert "19350101" <= exam.patient_birth_date <= "19800101"
        assert re.fullmatch(r"([01]\d|2[0-3])([0-5]\d){2}\.000000", exam.study_time)
        assert re.fullmatch(UID_PATTERN, exam.study_instance_uid) and re.fullmatch(
            r"\w+\^\w+", exam.patient_name
        )
        assert exam.other_attrs == ";".join(
            key if attrs[key] is None else f"{key}={attrs[key]}"
            for key in sorted(attrs)
        )


def test_images_inherit_exam_attributes_and_overrides(spark, odd_dir, odd_rows):
    exams = {
        row.exam_id: row for row in imaging.generate_exams(spark, odd_dir).collect()
    }
    images_by_exam = defaultdict(list)
    for image in imaging.exam_instances(spark, odd_dir).collect():
        images_by_exam[image.exam_id].append(image)
    for request in odd_rows["exam_requests"]:
        exam, attrs = exams[request["exam_id"]], request["image_attrs"] or {}
        issuer = attrs.get("IssuerOfPatientID", "FAKE INSTITUTION")
        institution = attrs.get(
            "InstitutionName", None if issuer is None else f"{issuer} Clinic 1"
        )
        assert sorted(
            image.image_index for image in images_by_exam[exam.exam_id]
        ) == list(range(exam.num_images))
        for image in images_by_exam[exam.exam_id]:
            assert all(
                image[name] == exam[name] for name in (*SHARED_ATTRIBUTES, STUDY)
            )
            assert (image.institution_name, image.content_date) == (
                institution,
                exam.study_date,
            )
            assert ("modality" in image.extra) == (
                "modality" in attrs
            ) and "Issuer" not in image.extra


def test_exam_images_have_unique_uids_and_match_source_pixel_sizes(spark, odd_dir):
    pixel_sizes = dict(
        collect_sorted_rows(
            imaging.normalize_pixels(spark, odd_dir).select(
                "file_path", F.length("pixel_data")
            )
        )
    )
    images_df = imaging.generate_exam_images(spark, odd_dir)
    expected = [
        (*row, pixel_sizes.get(row[-1]))
        for row in collect_sorted_rows(imaging.image_assignments(spark, odd_dir))
    ]
    assert (
        collect_sorted_rows(
            images_df, "exam_id", "image_index", "image_path", "pixel_bytes"
        )
        == expected
    )
    uids = {uid for (uid,) in collect_sorted_rows(images_df, "sop_instance_uid")}
    assert_all_match(UID_PATTERN, uids)
    assert len(uids) == len(expected) and max(map(len, uids)) <= 64


def test_global_exam_overrides_apply_to_every_image(spark, pool):
    overrides = {
        "Modality": "US",
        "StudyDescription": "KNEE",
        "Manufacturer": "ACME",
        "ManufacturerModelName": "M2",
    }
    exams_df = synthetic.generate_exams(
        synthetic.exam_requests(spark, 2, num_images=8), **overrides
    )
    images_df = synthetic.expand_exams(exams_df, pool)
    assert (
        collect_sorted_rows(images_df, *map(ATTRIBUTE_COLUMNS.get, overrides))
        == [tuple(overrides.values())] * 16
    )


def test_chunked_expansion_assigns_every_image_of_large_exam(spark, pool):
    exams_df = synthetic.generate_exams(
        synthetic.exam_requests(spark, 1, num_images=22)
    )
    assignments = collect_sorted_rows(
        synthetic.assign_exam_images(exams_df, pool, images_per_chunk=7),
        "image_index",
        "image_path",
    )
    assert assignments == [(index, f"images/{'ab'[index % 2]}") for index in range(22)]


def test_sex_and_laterality_cycle_across_exams(spark, pool):
    requests_df = synthetic.exam_requests(
        spark, 6, num_images=1, image_paths=["images/b"]
    )
    images_df = synthetic.expand_exams(synthetic.generate_exams(requests_df), pool)
    expected = [(n, "FM"[n % 2], ["", "L", "R"][n % 3], b"123456") for n in range(6)]
    assert (
        collect_sorted_rows(
            images_df, "exam_id", "patient_sex", "laterality", "pixel_data"
        )
        == expected
    )


def test_image_path_selects_image_without_adding_an_attribute(spark, pool):
    instances_df = synthetic.generate_instances(spark, 2, pool, image_path="images/b")
    assert [(row.pixel_data, row.extra) for row in instances_df.collect()] == [
        (b"123456", {})
    ] * 2


def test_builds_one_standalone_instance_per_path_with_request_overrides(spark, pool):
    requests = [
        {
            "exam_id": -1,
            "num_images": 0,
            "image_paths": ["images/b", None, "images/a", "missing", "images/b"],
        },
        {
            "exam_id": 2,
            "image_paths": ["images/b"],
            "image_attrs": {"IssuerOfPatientID": None, "KVP": "9"},
        },
        {"exam_id": 3, "num_images": 4},
    ]
    instances_df = synthetic.build_standalone_instances(
        table(spark, "exam_requests", requests), pool
    )
    assert collect_sorted_rows(
        instances_df,
        "exam_id",
        "entry_no",
        "pixel_data",
        "institution_name",
        "manufacturer",
        "extra.KVP",
    ) == [
        *(
            (
                -1,
                n,
                None if n % 4 else b"123456",
                "FAKE INSTITUTION Clinic 1",
                None,
                None,
            )
            for n in range(5)
        ),
        (2, 0, b"123456", None, None, "9"),
    ]
    assert len(set(collect_sorted_rows(instances_df, "sop_instance_uid"))) == 6


def test_attach_pixels_spreads_skewed_join_key_across_partitions(spark, pool):
    instances_df = spark.range(4_000).withColumn("image_path", F.lit("images/b"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = synthetic.attach_pixels(
            instances_df, pool, F.col("id"), task_bytes=100_000
        )
        partition_counts = collect_sorted_rows(
            joined_df.groupBy(F.spark_partition_id()).agg(
                F.count("pixel_data").alias("n")
            ),
            "n",
        )
    assert (
        sum(n for (n,) in partition_counts) == 4_000 and max(partition_counts)[0] < 800
    )
