-- Unicode white space and U+001C to U+001F at either end of a text.
SELECT '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$' AS pattern
