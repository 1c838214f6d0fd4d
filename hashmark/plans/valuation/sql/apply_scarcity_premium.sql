-- uses: value_over_replacement
SELECT *, if(position = 'QB', vor * 1.5, vor) AS vor_adj FROM value_over_replacement
