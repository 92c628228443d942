-- uses: figure_correlations
SELECT (row_number() OVER (ORDER BY abs(c.correlation) DESC NULLS LAST, place_1, place_2))::INT AS place,
       variable_1, variable_2, round(c.correlation, 3) AS correlation
FROM figure_correlations c
WHERE place_1 < place_2
QUALIFY place <= 5
