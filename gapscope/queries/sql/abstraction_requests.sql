SELECT note_id, patient_id,
       concat_ws(
           chr(10), concat('Patient ID: ', patient_id), 'Condition: heart_failure',
           'Quality Measure: HF_GDMT_GAP', '', 'Clinical Note:', coalesce(clinical_note, '')
       ) AS request,
       CAST(length(coalesce(clinical_note, '')) AS INTEGER) AS note_length_chars
FROM clinical_notes
