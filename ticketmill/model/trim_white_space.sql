-- A lambda that removes Unicode white space from both ends of a text.
lambda t: regexp_replace(t, '^[\p{Z}\t-\r\x{85}]+|[\p{Z}\t-\r\x{85}]+$', '', 'g')
