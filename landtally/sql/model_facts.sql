raw AS (FROM output_ag),
$ascii_trimmed,
$typed_facts
