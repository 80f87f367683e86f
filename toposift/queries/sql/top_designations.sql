SELECT row_number() OVER (ORDER BY count(*) DESC, desig_cd)::INT AS rank_no, desig_cd,
       count(*) AS name_rows
FROM names WHERE administrative GROUP BY desig_cd QUALIFY rank_no <= 10
