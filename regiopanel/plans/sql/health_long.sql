-- The wide health file unpivoted, NULL cells kept.
SELECT Year AS year, Metric AS metric, Demographic AS demographic, header AS state,
       CASE WHEN regexp_full_match(cell, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
            THEN TRY_CAST(regexp_replace(cell, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value
FROM (UNPIVOT (SELECT Year, Metric, Demographic,
                      -- empty cells become a non-number so the unpivot keeps them
                      COALESCE(COLUMNS(* EXCLUDE (Year, Metric, Demographic))::VARCHAR, 'empty') FROM health_wide)
      ON COLUMNS(* EXCLUDE (Year, Metric, Demographic)) INTO NAME header VALUE cell)
