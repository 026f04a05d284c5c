-- A lambda from a field id to the field's text in the current document.
lambda wanted: coalesce(
    nullif(nullif([
        coalesce(nullif(entry.value, ''), entry.items[1].customFieldItem)
        FOR entry IN customFieldValues IF entry.customFieldId = wanted
    ][1], 'n/a'), 'N/A'),
    ''
)
