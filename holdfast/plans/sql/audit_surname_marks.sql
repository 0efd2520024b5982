SELECT surname, strpos(surname, '?')::INT AS mark_position
FROM customerinfo
WHERE contains(surname, '?')
