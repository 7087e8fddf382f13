(' ' || chr(9) || chr(13) || chr(10))
