-- Raw measure and count text beside their parses.
SELECT Data_Value, Number,
       CASE WHEN regexp_full_match(Data_Value, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
            THEN TRY_CAST(regexp_replace(Data_Value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value_num,
       CASE WHEN regexp_full_match(Number, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
            THEN TRY_CAST(regexp_replace(Number, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS number_num
FROM survey_records
