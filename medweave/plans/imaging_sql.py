"""DuckDB SQL reference implementations of the queries in ``imaging``."""

from medweave.functions.dicom import MODALITIES
from medweave.plans.shared_sql import (
    ARCHIVE,
    ARRIVALS,
    FOLDER,
    PIXEL_BYTES,
    percentile_sql,
)

USABLE_IMAGES = """(
    SELECT *, CASE pixel_mode WHEN 'L' THEN 1 WHEN 'RGB' THEN 3 WHEN 'RGBA' THEN 4 END AS channels
    FROM source_images
    WHERE height > 0 AND width > 0 AND octet_length(pixels) = height::HUGEINT * width * channels)"""

_STUDY_DATE = """
    CASE WHEN regexp_full_match(study_date, '[0-9]{8}') AND NOT starts_with(study_date, '0000')
         THEN try_strptime(study_date, '%Y%m%d')::DATE END"""

NORMALIZE_PIXELS = rf"""
    WITH usable AS (
        SELECT file_path, if(channels = 1, 'MONOCHROME1', 'RGB') AS photometric_interpretation,
               least(channels, 3) AS samples_per_pixel, if(channels = 1, NULL, 0) AS planar_configuration,
               height AS pixel_rows, width AS pixel_columns, 8 AS bits_allocated, 8 AS bits_stored,
               7 AS high_bit, 0 AS pixel_representation,
               if(channels = 4, unhex(regexp_replace(hex(pixels), '(......)..', '\1', 'g')), pixels)
                   AS pixel_data
        FROM {USABLE_IMAGES})
    FROM (SELECT file_path FROM source_images) LEFT JOIN usable USING (file_path)"""

PIXEL_STATISTICS = f"""
    WITH images AS (
        SELECT file_path, pixel_mode, channels, regexp_extract_all(hex(pixels), '..') AS bytes
        FROM {USABLE_IMAGES}),
    samples AS (
        SELECT file_path, pixel_mode[(generate_subscripts(bytes, 1) - 1) % channels + 1] AS channel,
               ('0x' || unnest(bytes))::INT AS value
        FROM images)
    SELECT file_path, channel, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
           {percentile_sql("value", 50)} AS median_value, stddev_pop(value) AS stddev_value,
           count(*) FILTER (value IN (0, 255)) AS clipped
    FROM samples WHERE channel <> 'A' GROUP BY file_path, channel"""

EXAM_UIDS = """
    SELECT exam_id, '2.999.42.4.' || (exam_id + if(exam_id < 0, 1::HUGEINT << 64, 0)) AS study_instance_uid
    FROM exam_requests"""

REQUEST_ATTRIBUTES = """
    WITH entries AS (
        SELECT exam_id, unnest(map_keys(image_attrs)) AS key, unnest(map_values(image_attrs)) AS value,
               1 AS precedence
        FROM exam_requests
        UNION ALL SELECT exam_id, 'IssuerOfPatientID', 'TEST NETWORK', 0 FROM exam_requests)
    SELECT exam_id, string_agg(concat_ws('=', key, value), ';' ORDER BY key) AS attributes
    FROM (FROM entries QUALIFY precedence = max(precedence) OVER (PARTITION BY exam_id, key))
    GROUP BY exam_id"""

IMAGE_ASSIGNMENTS = f"""
    WITH pools AS (
        SELECT {FOLDER} AS folder, list(file_path ORDER BY file_path) AS paths FROM source_images GROUP BY 1),
    slots AS (
        SELECT exam_id, coalesce(image_paths, paths) AS pool,
               unnest(range(coalesce(num_images, 4)))::INT AS image_index
        FROM exam_requests LEFT JOIN pools ON folder = coalesce(image_dir, 'images'))
    SELECT exam_id, image_index, pool[image_index % nullif(len(pool), 0) + 1] AS image_path FROM slots"""

FRESH_FILE_META = f"""
    SELECT arrival_id, '1.2.840.10008.5.1.4.1.1.7' AS media_storage_sop_class_uid,
           sop_instance_uid AS media_storage_sop_instance_uid, '1.2.840.10008.1.2.1' AS transfer_syntax_uid,
           'MEDWEAVE' AS implementation_version_name, '2.999.0' AS implementation_class_uid,
           'MEDWEAVE' AS source_application_entity_title, true AS is_implicit_vr, true AS is_little_endian
    FROM {ARRIVALS}"""

VALIDATE_INSTANCES = rf"""
    SELECT arrival_id, faults = '' AS valid, faults FROM (
        SELECT arrival_id, concat_ws(',',
            if(length(sop_instance_uid) <= 64
               AND regexp_full_match(sop_instance_uid, '(0|[1-9][0-9]*)(\.(0|[1-9][0-9]*))+'), NULL, 'uid'),
            if(patient_id <> '', NULL, 'patient'),
            if(study_instance_uid <> '', NULL, 'study'),
            if({_STUDY_DATE} IS NULL, 'date', NULL),
            if(modality IN {tuple(MODALITIES)}, NULL, 'modality'),
            if(pixel_data IS NULL OR octet_length(pixel_data) * 8
               = pixel_rows::HUGEINT * pixel_columns * samples_per_pixel * bits_allocated, NULL, 'pixels'),
            if(file_meta.media_storage_sop_instance_uid = sop_instance_uid, NULL, 'meta'),
            if(is_implicit_vr AND file_meta.transfer_syntax_uid = '1.2.840.10008.1.2.1'
               OR NOT is_implicit_vr AND file_meta.transfer_syntax_uid = '1.2.840.10008.1.2',
               'encoding', NULL)) AS faults
        FROM {ARRIVALS})"""

ARCHIVE_INSTANCES = f"""
    SELECT sop_instance_uid, arrival_id, received_at, patient_id, study_instance_uid, study_description,
           sha256(pixel_data) AS pixel_sha256
    FROM {ARCHIVE}"""

ARCHIVE_VERSION_HISTORY = f"""
    WITH contents AS (
        SELECT sop_instance_uid, received_at, arrival_id,
               [patient_id, patient_name, study_instance_uid, study_description, hex(pixel_data)] AS content
        FROM {ARRIVALS} WHERE sop_instance_uid IS NOT NULL),
    changes AS (
        SELECT *, row_number() OVER in_uid AS n, content IS DISTINCT FROM lag(content) OVER in_uid AS changed
        FROM contents WINDOW in_uid AS (PARTITION BY sop_instance_uid ORDER BY received_at, arrival_id)),
    numbered AS (
        SELECT *, (sum(changed::INT) OVER (PARTITION BY sop_instance_uid ORDER BY n))::INT AS version
        FROM changes)
    SELECT sop_instance_uid, version, arg_min(arrival_id, n) AS arrival_id, count(*) AS arrivals,
           min(received_at) AS valid_from,
           lead(min(received_at)) OVER (PARTITION BY sop_instance_uid ORDER BY version) AS valid_to
    FROM numbered GROUP BY sop_instance_uid, version"""

STUDY_CATALOG = f"""
    WITH studies AS (
        SELECT study_instance_uid, min(nullif(patient_id, '')) AS patient_id, min({_STUDY_DATE}) AS study_date,
               coalesce(string_agg(DISTINCT modality, ',' ORDER BY modality), '') AS modalities,
               count(DISTINCT series_instance_uid) AS series, count(*) AS instances, {PIXEL_BYTES}
        FROM {ARCHIVE} WHERE study_instance_uid IS NOT NULL GROUP BY study_instance_uid)
    SELECT *, (SELECT p.study_instance_uid FROM studies p
               WHERE p.patient_id = s.patient_id AND p.study_date < s.study_date
               ORDER BY p.study_date DESC, p.study_instance_uid DESC LIMIT 1) AS prior_study_uid
    FROM studies s"""

EXAM_CONSISTENCY_AUDIT = f"""
    WITH counted AS (
        SELECT study_instance_uid, attribute, value, count(*) AS n
        FROM {ARCHIVE} UNPIVOT INCLUDE NULLS (value FOR attribute IN (
            patient_id, patient_name, patient_birth_date, accession_number, manufacturer,
            manufacturer_model_name, modality, study_date, study_time, referring_physician_name,
            study_description))
        WHERE study_instance_uid IS NOT NULL GROUP BY ALL)
    SELECT study_instance_uid, attribute, count(*) AS variants,
           first(value ORDER BY n DESC, value NULLS LAST) AS usual_value, (sum(n) - max(n))::BIGINT AS deviating
    FROM counted GROUP BY 1, 2 HAVING count(*) > 1"""

UID_COLLISIONS = f"""
    WITH identified AS (
        SELECT *, [patient_id, study_instance_uid, hex(pixel_data)] AS image
        FROM {ARRIVALS} WHERE sop_instance_uid IS NOT NULL),
    judged AS (
        SELECT *, first(arrival_id) OVER latest AS kept_arrival_id, first(image) OVER latest AS kept_image
        FROM identified
        WINDOW latest AS (PARTITION BY sop_instance_uid ORDER BY received_at DESC, arrival_id DESC))
    SELECT sop_instance_uid, count(*) AS arrivals, count(DISTINCT image) AS identities,
           count(DISTINCT patient_id) AS patients, kept_arrival_id,
           count(*) FILTER (image IS DISTINCT FROM kept_image) AS overwritten
    FROM judged GROUP BY sop_instance_uid, kept_arrival_id HAVING identities > 1"""

ARCHIVE_STORAGE_TOTALS = f"""
    SELECT CASE grouping(institution_name, modality) WHEN 0 THEN 'modality' WHEN 1 THEN 'institution'
                ELSE 'total' END AS level,
           institution_name, modality, count(*) AS instances, count(DISTINCT study_instance_uid) AS studies,
           count(DISTINCT patient_id) AS patients, {PIXEL_BYTES}
    FROM {ARCHIVE} GROUP BY ROLLUP (institution_name, modality) HAVING count(*) > 0"""

REKEYED_IMAGE_COPIES = f"""
    SELECT sha256(pixel_data) AS pixel_sha256, count(*) AS copies,
           count(DISTINCT study_instance_uid) AS studies,
           first(sop_instance_uid ORDER BY received_at, arrival_id) AS first_uid,
           octet_length(pixel_data) * (count(*) - 1) AS spare_bytes
    FROM {ARCHIVE} WHERE octet_length(pixel_data) > 0 GROUP BY pixel_data HAVING count(*) > 1"""
