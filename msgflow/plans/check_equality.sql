WITH a AS (SELECT masked_addr FROM contacts),
b AS (SELECT masked_addressees AS masked_addr FROM messages WHERE direction = 'outbound')
SELECT masked_addr, 'a_minus_b' AS which_diff FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT masked_addr, 'b_minus_a' FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
