'^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+\z'
