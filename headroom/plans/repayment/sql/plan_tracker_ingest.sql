WITH split AS (
    SELECT line_no,
           regexp_full_match(csv_record || ',', '(("([^"]|"")*"|[^",\r\n]*),){5}') AS well_formed,
           list_transform(
               regexp_extract_all(csv_record || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1),
               lambda field: nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
           ) AS found,
           if(well_formed, found, NULL) AS fields
    FROM plan_tracker
), dated AS (
    SELECT *, trim(fields[5], ' ') AS written,
           if(regexp_full_match(written, '\d\d?[/.-]\d\d?[/.-]\d{4}( \d\d?:\d\d(:\d\d)?)?'),
              try_strptime(translate(written, '.-', '//'), ['%d/%m/%Y', '%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S']),
              NULL) AS creation_date
    FROM split
)
SELECT line_no, fields[2] AS status, fields[3] AS user_id, fields[4] AS reason, creation_date,
       CASE WHEN NOT well_formed THEN 'bad_record'
            WHEN creation_date IS NULL AND written <> '' THEN 'bad_date' END AS problem
FROM dated
